WITH pairs AS (
    SELECT
        a.column_name AS column_a,
        b.column_name AS column_b,
        count(a.value + b.value) AS row_count,
        corr(a.value, b.value) AS coefficient
    FROM encoded_cells AS a
    JOIN encoded_cells AS b ON a.row_key = b.row_key AND a.column_name < b.column_name
    GROUP BY ALL
)
SELECT
    * EXCLUDE (coefficient),
    CASE WHEN abs(coefficient) <= 1e-9 THEN 0 WHEN isfinite(coefficient) THEN coefficient END AS correlation
FROM pairs
