SELECT
    latitude,
    longitude,
    year || ' - ' || complaint_type AS year_w_complaint,
    count(*) AS complaint_count_x_lat_long
FROM readable_complaints
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND year >= 2017
GROUP BY ALL
