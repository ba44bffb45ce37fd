WITH layouts AS (
    SELECT 'census' AS feed, list(column_name) AS names FROM (DESCRIBE census)
    UNION ALL
    SELECT 'crime', list(column_name) FROM (DESCRIBE crime)
    UNION ALL
    SELECT 'evictions', list(column_name) FROM (DESCRIBE evictions)
),
classified AS (
    SELECT
        feed,
        file_name,
        [lower(field) FOR field IN fields] = names AS is_header,
        CASE
            WHEN line_no = 1 THEN 'first'
            WHEN text = '' THEN 'empty'
            WHEN is_header THEN 'header'
            WHEN len(fields) < len(names) THEN 'short'
            WHEN len(fields) > len(names) THEN 'long'
            ELSE 'good'
        END AS kind
    FROM split_lines
    JOIN layouts USING (feed)
)
SELECT
    feed,
    file_name,
    bool_or(kind = 'first' AND is_header) AS header_ok,
    count(*) FILTER (kind = 'empty') AS empty_lines,
    count(*) FILTER (kind = 'header') AS repeated_headers,
    count(*) FILTER (kind = 'short') AS short_lines,
    count(*) FILTER (kind = 'long') AS long_lines,
    count(*) FILTER (kind = 'good') AS good_lines
FROM classified
GROUP BY feed, file_name
