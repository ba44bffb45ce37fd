-- Complaints and evictions side by side, each with the first of its five panel years.
SELECT 'crime' AS source, 2017 AS first_year, date_text, year, borough, latitude, longitude
FROM readable_complaints
UNION ALL
SELECT 'evictions', 2018, date_text, year, borough, latitude, longitude
FROM readable_evictions
