SELECT census.* EXCLUDE (county, incomeerr, incomepercap, incomepercaperr), totals.*
FROM census
LEFT JOIN (
    SELECT census_tract AS blockcode, count(*) AS eviction_count_x_lat_long
    FROM placed_evictions
    GROUP BY ALL
) AS totals ON censustract = blockcode
