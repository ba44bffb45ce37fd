SELECT complaint.*, census_tract
FROM readable_complaints AS complaint
JOIN complete_boxes ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_long AND max_long
