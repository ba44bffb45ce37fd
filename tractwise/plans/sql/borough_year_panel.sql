SELECT *
FROM borough_year_evictions
JOIN borough_year_complaints USING (borough, relative_data_year)
JOIN borough_cohort_outcomes USING (borough, relative_data_year)
