-- Evictions with their date and point read from text; null where that fails.
SELECT
    court_index_number,
    docket_number,
    executed_date AS date_text,
    latitude AS latitude_text,
    longitude AS longitude_text,
    lower(nullif(borough, '')) AS borough,
    CASE
        WHEN regexp_full_match(executed_date, '\d{1,2}/\d{1,2}/\d{4}') AND executed_date NOT LIKE '%0000'
            THEN try_strptime(executed_date, '%m/%d/%Y')::DATE
    END AS executed_on,
    year(executed_on)::INTEGER AS year,
    CASE
        WHEN regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN try_cast(latitude AS DOUBLE)
    END AS latitude,
    CASE
        WHEN regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN try_cast(longitude AS DOUBLE)
    END AS longitude
FROM evictions
