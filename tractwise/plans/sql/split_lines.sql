-- Delivered lines without their carriage return, and their fields.
SELECT
    * EXCLUDE (line),
    regexp_replace(line, '\r$', '') AS text,
    string_split(text, CASE feed WHEN 'census' THEN ',' ELSE chr(9) END) AS fields
FROM landed_lines
