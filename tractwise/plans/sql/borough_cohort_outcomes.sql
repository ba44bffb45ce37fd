SELECT
    borough,
    year - 2006 AS relative_data_year,
    sum(graduates) AS annual_grad_n,
    sum(dropouts) AS annual_dropped_out_n
FROM readable_outcomes
WHERE has_count AND borough IS NOT NULL AND year BETWEEN 2002 AND 2006
GROUP BY ALL
