WITH probes (table_name, column_count, row_count, probe_rows) AS (
    SELECT 'census', 36, count(*), count(*) FILTER (borough = 'Bronx') FROM census
    UNION ALL
    SELECT 'census_block', 4, count(*), count(*) FROM census_block
    UNION ALL
    SELECT 'crime', 35, count(*), (SELECT count(*) FROM partition_filtered_complaints) FROM crime
    UNION ALL
    SELECT 'evictions', 20, count(*), count(*) FILTER (borough = 'BRONX') FROM evictions
    UNION ALL
    SELECT 'grad_outcomes', 23, count(*), count(*) FILTER (dbn = '01M448') FROM grad_outcomes
    UNION ALL
    SELECT 'hs_info', 64, count(*), count(*) FILTER (dbn = '01M448') FROM hs_info
    UNION ALL
    SELECT 'jobs', 30, count(*), count(*) FILTER (contains(agency, 'HOUSING')) FROM jobs
)
SELECT *, probe_rows > 0 AS passed FROM probes
