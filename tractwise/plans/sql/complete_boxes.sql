SELECT *
FROM tract_bounding_boxes
WHERE census_tract IS NOT NULL AND min_lat IS NOT NULL AND min_long IS NOT NULL
