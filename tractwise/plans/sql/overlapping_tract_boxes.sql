SELECT
    a.census_tract AS tract_a,
    b.census_tract AS tract_b,
    greatest(a.min_lat, b.min_lat) AS min_lat,
    least(a.max_lat, b.max_lat) AS max_lat,
    greatest(a.min_long, b.min_long) AS min_long,
    least(a.max_long, b.max_long) AS max_long
FROM complete_boxes AS a
JOIN complete_boxes AS b
    ON a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat
    AND a.min_long <= b.max_long AND b.min_long <= a.max_long
    AND a.census_tract < b.census_tract
