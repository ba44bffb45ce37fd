SELECT
    source,
    CASE
        WHEN coalesce(date_text, '') = '' THEN 'missing_date'
        WHEN year IS NULL THEN 'unreadable_date'
        WHEN year NOT BETWEEN first_year AND first_year + 4 THEN 'outside_years'
        WHEN borough IS NULL THEN 'missing_borough'
        ELSE 'used'
    END AS outcome,
    count(*) AS row_count
FROM readable_events
GROUP BY ALL
UNION ALL
SELECT
    'grad_outcomes',
    CASE
        WHEN NOT has_count THEN 'no_count'
        WHEN year IS NULL OR year NOT BETWEEN 2002 AND 2006 THEN 'other_cohort'
        WHEN NOT has_school THEN 'unknown_school'
        WHEN borough IS NULL THEN 'missing_borough'
        ELSE 'used'
    END,
    count(*)
FROM readable_outcomes
GROUP BY ALL
