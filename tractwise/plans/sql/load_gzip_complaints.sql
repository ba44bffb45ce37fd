WITH files AS (
    SELECT regexp_split_to_array(string_agg(line, chr(10) ORDER BY line_no, line_id), '\r\n|\r|\n') AS lines
    FROM landed_lines
    WHERE feed = 'crime'
    GROUP BY file_name
),
records AS (
    SELECT string_split(line, chr(9)) AS fields
    FROM (SELECT unnest(lines[2:]) AS line FROM files)
    WHERE line <> ''
)
SELECT nullif(COLUMNS(*), '')
FROM (
    SELECT
        fields[1] AS cmplnt_num, fields[2] AS cmplnt_fr_dt, fields[3] AS cmplnt_fr_tm,
        fields[4] AS cmplnt_to_dt, fields[5] AS cmplnt_to_tm, fields[6] AS addr_pct_cd,
        fields[7] AS rpt_dt, fields[8] AS ky_cd, fields[9] AS ofns_desc, fields[10] AS pd_cd,
        fields[11] AS pd_desc, fields[12] AS crm_atpt_cptd_cd, fields[13] AS law_cat_cd,
        fields[14] AS borough, fields[15] AS loc_of_occur_desc, fields[16] AS prem_typ_desc,
        fields[17] AS juris_desc, fields[18] AS jurisdiction_code, fields[19] AS parks_nm,
        fields[20] AS hadevelopt, fields[21] AS housing_psa, fields[22] AS x_coord_cd,
        fields[23] AS y_coord_cd, fields[24] AS susp_age_group, fields[25] AS susp_race,
        fields[26] AS susp_sex, fields[27] AS transit_district, fields[28] AS latitude,
        fields[29] AS longitude, fields[30] AS lat_lon, fields[31] AS patrol_boro,
        fields[32] AS station_name, fields[33] AS vic_age_group, fields[34] AS vic_race,
        fields[35] AS vic_sex
    FROM records
)
