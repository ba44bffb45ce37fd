WITH headers AS (
    SELECT feed, arg_min(text, line_id) AS header, arg_min(fields, line_id) AS names
    FROM split_lines
    WHERE line_no = 1
    GROUP BY feed
),
cells AS (
    SELECT feed, generate_subscripts(fields, 1) AS position, unnest(fields) AS value
    FROM split_lines
    JOIN headers USING (feed)
    WHERE line_no > 1 AND text <> header AND len(fields) = len(names)
)
SELECT
    feed,
    position::INTEGER AS position,
    column_name,
    count(value) AS value_count,
    CASE
        WHEN bool_and(regexp_full_match(value, ' *[+-]?\d{1,18} *')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM (SELECT feed, generate_subscripts(names, 1) AS position, unnest(names) AS column_name FROM headers)
LEFT JOIN (SELECT * FROM cells WHERE value <> '') USING (feed, position)
GROUP BY feed, position, column_name
