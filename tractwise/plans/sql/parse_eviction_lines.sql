SELECT line_id, nullif(COLUMNS(* EXCLUDE (line_id)), '')
FROM (
    SELECT
        line_id,
        fields[1] AS court_index_number, fields[2] AS docket_number, fields[3] AS eviction_address,
        fields[4] AS eviction_apartment_number, fields[5] AS executed_date,
        fields[6] AS marshal_first_name, fields[7] AS marshal_last_name,
        fields[8] AS residential_or_commercial, fields[9] AS borough,
        fields[10] AS eviction_postcode, fields[11] AS ejectment,
        fields[12] AS eviction_or_legal_possession, fields[13] AS latitude, fields[14] AS longitude,
        fields[15] AS community_board, fields[16] AS council_district, fields[17] AS census_tract,
        fields[18] AS bin, fields[19] AS bbl, fields[20] AS nta
    FROM split_lines
    WHERE feed = 'evictions' AND line_no <> 1 AND text <> ''
)
