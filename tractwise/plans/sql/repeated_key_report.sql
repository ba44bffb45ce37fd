WITH per_key AS (
    SELECT 'crime' AS table_name, count(*) AS copies, count(DISTINCT t) AS variants
    FROM crime AS t GROUP BY cmplnt_num
    UNION ALL
    SELECT 'evictions', count(*), count(DISTINCT t)
    FROM evictions AS t GROUP BY court_index_number, docket_number
    UNION ALL
    SELECT 'grad_outcomes', count(*), count(DISTINCT t)
    FROM grad_outcomes AS t GROUP BY dbn, cohort, demographic
    UNION ALL
    SELECT 'jobs', count(*), count(DISTINCT t)
    FROM jobs AS t GROUP BY job_id, posting_type
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(variants), 0)::BIGINT AS distinct_rows,
    count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (variants > 1) AS conflicting_keys
FROM (SELECT unnest(['crime', 'evictions', 'grad_outcomes', 'jobs']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY ALL
