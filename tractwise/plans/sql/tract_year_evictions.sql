SELECT census_tract, year, count(*) AS annual_evictions_x_census_tract
FROM placed_evictions
GROUP BY ALL
