WITH numbers AS (
    SELECT
        struct_pack(census_tract, relative_data_year, complaint_type) AS key,
        COLUMNS(* EXCLUDE (census_tract, relative_data_year, complaint_type, borough, childpoverty))::DOUBLE
    FROM abt_panel
)
SELECT key.*, coalesce(COLUMNS(* EXCLUDE (key)), median(COLUMNS(* EXCLUDE (key))) OVER ())
FROM numbers
