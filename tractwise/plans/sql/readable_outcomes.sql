-- Every graduation outcome with its numbers read from text, and its school if there is one.
SELECT
    coalesce(total_grads_n NOT IN ('', 's'), false) AS has_count,
    school.dbn IS NOT NULL AS has_school,
    lower(nullif(school.borough, '')) AS borough,
    nullif(school.census_tract, '') AS census_tract,
    CASE WHEN regexp_full_match(cohort, ' *[+-]?\d+ *') THEN try_cast(cohort AS INTEGER) END AS year,
    CASE
        WHEN regexp_full_match(total_grads_n, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN try_cast(total_grads_n AS DOUBLE)
    END AS graduates,
    CASE
        WHEN regexp_full_match(dropped_out_n, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN try_cast(dropped_out_n AS DOUBLE)
    END AS dropouts
FROM grad_outcomes AS outcome
LEFT JOIN hs_info AS school ON outcome.dbn = school.dbn
