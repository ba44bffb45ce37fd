SELECT latitude, longitude, count(*) AS eviction_count_x_lat_long
FROM readable_evictions
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL
