-- The encoded base table with one row per numeric cell.
SELECT *
FROM (
    SELECT
        (census_tract, relative_data_year, complaint_type)::VARCHAR AS row_key,
        COLUMNS(* EXCLUDE (census_tract, relative_data_year, complaint_type))::DOUBLE
    FROM abt_encoded_export
)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))
