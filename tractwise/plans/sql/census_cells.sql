-- The census with one row per tract and measure, NaN turned into null.
SELECT censustract, lower(nullif(borough, '')) AS borough, measure, nullif(value, 'NaN') AS value
FROM (SELECT censustract, borough, COLUMNS(* EXCLUDE (censustract, county, borough))::DOUBLE FROM census)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (censustract, borough))))
