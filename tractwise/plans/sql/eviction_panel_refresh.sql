WITH delivered AS (
    SELECT
        lower(borough) AS borough,
        year(try_strptime(executed_date, '%m/%d/%Y'))::INTEGER - 2022 AS relative_data_year,
        1 AS added
    FROM parse_eviction_lines
    WHERE regexp_full_match(executed_date, '\d{1,2}/\d{1,2}/\d{4}')
)
SELECT
    borough,
    relative_data_year,
    sum(coalesce(annual_evictions_x_borough, added))::BIGINT AS annual_evictions_x_borough,
    count(added) AS added_evictions
FROM (SELECT * FROM borough_year_evictions UNION ALL BY NAME SELECT * FROM delivered)
WHERE relative_data_year BETWEEN -4 AND 0
GROUP BY borough, relative_data_year
