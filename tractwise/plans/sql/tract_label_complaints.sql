SELECT
    census_tract,
    year || ' - ' || complaint_type AS year_w_complaint,
    count(*) AS annual_complaints_x_census_tract
FROM placed_complaints
WHERE year >= 2017
GROUP BY ALL
