SELECT
    borough,
    measure,
    count(value) AS value_count,
    avg(value) AS mean,
    stddev_pop(value) AS stddev,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM census_cells
GROUP BY ALL
