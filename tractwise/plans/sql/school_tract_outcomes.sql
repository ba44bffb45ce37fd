SELECT census_tract, sum(graduates) AS annual_grad_n, sum(dropouts) AS annual_dropped_out_n
FROM readable_outcomes
WHERE has_count
GROUP BY ALL
