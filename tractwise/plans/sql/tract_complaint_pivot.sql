WITH counts AS (
    SELECT census_tract, year_w_complaint AS label, annual_complaints_x_census_tract AS complaints
    FROM tract_label_complaints
    WHERE year_w_complaint IS NOT NULL
),
cells AS (
    SELECT census_tract, unnest((SELECT list(DISTINCT label) FROM counts)) AS label
    FROM (SELECT DISTINCT census_tract FROM counts)
)
SELECT
    census_tract,
    label,
    dense_rank() OVER (ORDER BY label)::INTEGER AS position,
    coalesce(complaints, 0) AS complaints
FROM cells
LEFT JOIN counts USING (census_tract, label)
