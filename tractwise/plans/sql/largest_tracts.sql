SELECT row_number() OVER (ORDER BY point_count DESC, census_tract)::INTEGER AS rank, *
FROM tract_bounding_boxes
WHERE census_tract IS NOT NULL
QUALIFY rank <= 15
