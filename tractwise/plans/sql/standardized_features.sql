WITH numbers AS (
    SELECT
        struct_pack(census_tract, relative_data_year, complaint_type, childpoverty) AS kept,
        COLUMNS(* EXCLUDE (census_tract, relative_data_year, complaint_type, poverty, childpoverty))::DOUBLE
    FROM abt_encoded_export
),
filled AS (
    SELECT kept, coalesce(COLUMNS(* EXCLUDE (kept)), median(COLUMNS(* EXCLUDE (kept))) OVER ())
    FROM numbers
)
SELECT
    kept.*,
    coalesce(
        (COLUMNS(* EXCLUDE (kept)) - avg(COLUMNS(* EXCLUDE (kept))) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE (kept))) OVER (), 0),
        0
    )
FROM filled
