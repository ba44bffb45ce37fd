SELECT borough, year - 2022 AS relative_data_year, count(*) AS annual_evictions_x_borough
FROM readable_evictions
WHERE year BETWEEN 2018 AND 2022
GROUP BY ALL
