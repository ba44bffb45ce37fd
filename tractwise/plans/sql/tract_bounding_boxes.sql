SELECT
    left(nullif(blockcode, ''), 11) AS census_tract,
    count(*) AS point_count,
    min(latitude) FILTER (NOT isnan(latitude)) AS min_lat,
    max(latitude) FILTER (NOT isnan(latitude)) AS max_lat,
    min(longitude) FILTER (NOT isnan(longitude)) AS min_long,
    max(longitude) FILTER (NOT isnan(longitude)) AS max_long
FROM census_block
GROUP BY ALL
