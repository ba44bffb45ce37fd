SELECT
    borough,
    count(*) FILTER (year = 2018) AS evictions_m4,
    count(*) FILTER (year = 2019) AS evictions_m3,
    count(*) FILTER (year = 2020) AS evictions_m2,
    count(*) FILTER (year = 2021) AS evictions_m1,
    count(*) FILTER (year = 2022) AS evictions_0
FROM readable_evictions
WHERE borough IS NOT NULL AND year BETWEEN 2018 AND 2022
GROUP BY ALL
