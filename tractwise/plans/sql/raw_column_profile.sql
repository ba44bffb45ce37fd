WITH layouts (table_name, names, types) AS (
    SELECT 'census', list(column_name), list(column_type) FROM (DESCRIBE census)
    UNION ALL
    SELECT 'census_block', list(column_name), list(column_type) FROM (DESCRIBE census_block)
    UNION ALL
    SELECT 'crime', list(column_name), list(column_type) FROM (DESCRIBE crime)
    UNION ALL
    SELECT 'evictions', list(column_name), list(column_type) FROM (DESCRIBE evictions)
    UNION ALL
    SELECT 'grad_outcomes', list(column_name), list(column_type) FROM (DESCRIBE grad_outcomes)
    UNION ALL
    SELECT 'hs_info', list(column_name), list(column_type) FROM (DESCRIBE hs_info)
    UNION ALL
    SELECT 'jobs', list(column_name), list(column_type) FROM (DESCRIBE jobs)
),
records (table_name, cells) AS (
    SELECT 'census', [UNPACK(COLUMNS(*)::VARCHAR)] FROM census
    UNION ALL
    SELECT 'census_block', [UNPACK(COLUMNS(*)::VARCHAR)] FROM census_block
    UNION ALL
    SELECT 'crime', [UNPACK(COLUMNS(*)::VARCHAR)] FROM crime
    UNION ALL
    SELECT 'evictions', [UNPACK(COLUMNS(*)::VARCHAR)] FROM evictions
    UNION ALL
    SELECT 'grad_outcomes', [UNPACK(COLUMNS(*)::VARCHAR)] FROM grad_outcomes
    UNION ALL
    SELECT 'hs_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM hs_info
    UNION ALL
    SELECT 'jobs', [UNPACK(COLUMNS(*)::VARCHAR)] FROM jobs
),
declared AS (
    SELECT
        table_name,
        unnest(names) AS column_name,
        generate_subscripts(names, 1)::INTEGER AS position,
        MAP {'VARCHAR': 'string', 'INTEGER': 'int', 'DOUBLE': 'double'}[unnest(types)] AS data_type
    FROM layouts
),
counted AS (
    SELECT
        declared.*,
        count(cell.position) AS row_count,
        count(cell.position) FILTER (value IS NULL OR (data_type = 'double' AND value = 'nan')) AS null_count,
        count(*) FILTER (value = '') AS empty_count,
        count(*) FILTER (value = 's') AS suppressed_count
    FROM declared
    LEFT JOIN (
        SELECT table_name, generate_subscripts(cells, 1) AS position, unnest(cells) AS value FROM records
    ) AS cell ON declared.table_name = cell.table_name AND declared.position = cell.position
    GROUP BY ALL
)
SELECT *, 20 * (null_count + empty_count + suppressed_count) > row_count AS is_sparse FROM counted
