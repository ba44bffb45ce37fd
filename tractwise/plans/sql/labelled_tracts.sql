SELECT
    censustract AS census_tract,
    lower(nullif(borough, '')) AS borough,
    CASE
        WHEN NOT isnan(COLUMNS(* EXCLUDE (censustract, county, borough)))
            THEN COLUMNS(* EXCLUDE (censustract, county, borough))
    END
FROM census
WHERE NOT isnan(childpoverty)
