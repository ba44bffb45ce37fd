WITH levels AS (
    SELECT 1 AS part, 'borough' AS column_name, borough AS level, 0 AS number FROM abt_panel
    UNION ALL
    SELECT 2, 'relative_data_year', relative_data_year::VARCHAR, relative_data_year FROM abt_panel
    UNION ALL
    SELECT 3, 'complaint_type', complaint_type, 0 FROM abt_panel WHERE complaint_type IS NOT NULL
)
SELECT
    column_name,
    level,
    column_name || '_' || level AS indicator,
    row_number() OVER (ORDER BY part, number, level)::INTEGER AS position,
    count(*) AS row_count
FROM levels
GROUP BY part, column_name, level, number
