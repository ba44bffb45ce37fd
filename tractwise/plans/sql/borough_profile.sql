WITH residents AS (
    SELECT
        lower(borough) AS area,
        count(*) AS tracts,
        coalesce(sum(totalpop), 0)::BIGINT AS population,
        sum(childpoverty * totalpop) FILTER (totalpop > 0 AND NOT isnan(childpoverty))
            / sum(totalpop) FILTER (totalpop > 0 AND NOT isnan(childpoverty)) AS childpoverty,
        sum(unemployment * totalpop) FILTER (totalpop > 0 AND NOT isnan(unemployment))
            / sum(totalpop) FILTER (totalpop > 0 AND NOT isnan(unemployment)) AS unemployment
    FROM census
    WHERE borough <> ''
    GROUP BY area
),
totals AS (
    SELECT
        *,
        (
            SELECT coalesce(sum(annual_evictions_x_borough), 0)::BIGINT
            FROM borough_year_evictions WHERE borough = area
        ) AS evictions,
        (
            SELECT coalesce(sum(annual_complaint_counts), 0)::BIGINT
            FROM borough_year_complaints WHERE borough = area
        ) AS complaints
    FROM residents
)
SELECT
    * RENAME (area AS borough),
    CASE WHEN population > 0 THEN 1000 * evictions / population END AS evictions_per_1000,
    CASE WHEN population > 0 THEN 1000 * complaints / population END AS complaints_per_1000,
    (
        SELECT
            coalesce(sum(annual_dropped_out_n), 0)
            / nullif(coalesce(sum(annual_dropped_out_n), 0) + coalesce(sum(annual_grad_n), 0), 0)
        FROM borough_cohort_outcomes WHERE borough = area
    ) AS dropout_share
FROM totals
