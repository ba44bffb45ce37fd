WITH evicted AS (
    SELECT census_tract, count(*) AS total FROM placed_evictions WHERE year BETWEEN 2018 AND 2022 GROUP BY ALL
),
reported AS (
    SELECT census_tract, count(*) AS total FROM placed_complaints WHERE year BETWEEN 2017 AND 2021 GROUP BY ALL
),
boxed AS (
    SELECT census_tract, coalesce(evicted.total, 0) AS evictions, coalesce(reported.total, 0) AS complaints
    FROM complete_boxes
    LEFT JOIN evicted USING (census_tract)
    LEFT JOIN reported USING (census_tract)
)
SELECT
    censustract AS census_tract,
    totalpop,
    evictions,
    complaints,
    CASE WHEN totalpop > 0 THEN 1000 * evictions / totalpop END AS evictions_per_1000,
    CASE WHEN totalpop > 0 THEN 1000 * complaints / totalpop END AS complaints_per_1000
FROM census
LEFT JOIN boxed ON censustract = boxed.census_tract
