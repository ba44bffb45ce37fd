WITH matches AS (
    SELECT latitude, longitude, count(*)::INTEGER AS boxes
    FROM (SELECT DISTINCT latitude, longitude FROM readable_events)
    JOIN complete_boxes ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_long AND max_long
    GROUP BY ALL
)
SELECT
    source,
    CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN coalesce(boxes, 0) END AS box_count,
    count(*) AS row_count
FROM readable_events
LEFT JOIN matches USING (latitude, longitude)
GROUP BY ALL
