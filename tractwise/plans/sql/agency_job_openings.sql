WITH per_job AS (
    SELECT
        nullif(agency, '') AS employer,
        CASE
            WHEN regexp_full_match(posting_date, '\d{1,2}/\d{1,2}/\d{4}') AND posting_date NOT LIKE '%0000'
                THEN year(try_strptime(posting_date, '%m/%d/%Y'))::INTEGER
        END AS posting_year,
        job_id,
        count(*) AS postings,
        max(
            CASE
                WHEN regexp_full_match(num_of_positions, ' *\d{1,9} *') THEN num_of_positions::INTEGER
                ELSE 0
            END
        ) AS openings
    FROM jobs
    GROUP BY ALL
)
SELECT
    employer AS agency,
    posting_year,
    sum(postings)::BIGINT AS postings,
    count(*) AS distinct_jobs,
    sum(openings)::BIGINT AS openings
FROM per_job
GROUP BY ALL
