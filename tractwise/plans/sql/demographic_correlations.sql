WITH rates AS (
    SELECT census_tract, indicator, rate
    FROM tract_event_rates
    UNPIVOT INCLUDE NULLS (rate FOR indicator IN (evictions_per_1000, complaints_per_1000))
),
pairs AS (
    SELECT measure, indicator, value, rate, value IS NOT NULL AND rate IS NOT NULL AS complete
    FROM census_cells
    JOIN rates ON censustract = census_tract
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank,
        (rank() OVER by_rate + count(*) OVER by_rate) / 2 AS rate_rank
    FROM pairs
    WINDOW
        by_value AS (PARTITION BY measure, indicator, complete ORDER BY value),
        by_rate AS (PARTITION BY measure, indicator, complete ORDER BY rate)
),
coefficients AS (
    SELECT
        measure,
        indicator,
        count(*) FILTER (complete) AS tract_count,
        corr(value, rate) AS correlation,
        corr(value_rank, rate_rank) FILTER (complete) AS rank_correlation
    FROM ranked
    GROUP BY ALL
)
SELECT
    measure,
    indicator,
    tract_count,
    CASE
        WHEN abs(COLUMNS('correlation')) <= 1e-9 THEN 0
        WHEN isfinite(COLUMNS('correlation')) THEN COLUMNS('correlation')
    END
FROM coefficients
