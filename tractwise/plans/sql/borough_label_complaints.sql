SELECT borough, year || ' - ' || complaint_type AS year_w_complaint, count(*) AS annual_complaint_counts
FROM readable_complaints
WHERE year >= 2017
GROUP BY ALL
