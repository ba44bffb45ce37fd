SELECT *
FROM (
    SELECT *, NULL::BIGINT AS line_id FROM census
    UNION ALL BY NAME
    SELECT revision.*
    FROM parse_census_lines AS revision
    JOIN split_lines USING (line_id)
    WHERE len(fields) = 36 AND regexp_full_match(censustract, '\d{11}')
)
QUALIFY row_number() OVER (PARTITION BY censustract ORDER BY line_id DESC NULLS LAST) = 1
