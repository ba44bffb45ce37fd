SELECT borough, year - 2021 AS relative_data_year, complaint_type, count(*) AS annual_complaint_counts
FROM readable_complaints
WHERE year BETWEEN 2017 AND 2021
GROUP BY ALL
