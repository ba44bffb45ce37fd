WITH per_job AS (
    SELECT
        min(profile.borough) AS borough,
        max(
            CASE
                WHEN regexp_full_match(num_of_positions, ' *\d{1,9} *') THEN num_of_positions::INTEGER
                ELSE 0
            END
        ) AS openings
    FROM jobs
    LEFT JOIN borough_profile profile
        ON profile.borough = lower(trim(string_split(work_location, ',')[-1], ' '))
    GROUP BY job_id
),
per_borough AS (
    SELECT borough, count(*) AS job_count, sum(openings)::BIGINT AS positions FROM per_job GROUP BY ALL
)
SELECT
    borough,
    coalesce(job_count, 0) AS distinct_jobs,
    coalesce(positions, 0) AS openings,
    population,
    CASE WHEN population > 0 THEN 1000 * coalesce(positions, 0)::DOUBLE / population END
        AS openings_per_1000,
    childpoverty,
    unemployment,
    complaints_per_1000,
    dropout_share
FROM borough_profile
FULL JOIN per_borough USING (borough)
