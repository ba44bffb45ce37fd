SELECT
    census_tract,
    relative_data_year,
    complaint_type,
    (borough = 'bronx')::INTEGER AS borough_bronx,
    (borough = 'brooklyn')::INTEGER AS borough_brooklyn,
    (borough = 'manhattan')::INTEGER AS borough_manhattan,
    (borough = 'queens')::INTEGER AS borough_queens,
    (borough = 'staten island')::INTEGER AS borough_staten_island,
    (relative_data_year = -4)::INTEGER AS relative_data_year_m4,
    (relative_data_year = -3)::INTEGER AS relative_data_year_m3,
    (relative_data_year = -2)::INTEGER AS relative_data_year_m2,
    (relative_data_year = -1)::INTEGER AS relative_data_year_m1,
    (relative_data_year = 0)::INTEGER AS relative_data_year_0,
    coalesce(complaint_type = 'FELONY', false)::INTEGER AS complaint_type_felony,
    coalesce(complaint_type = 'MISDEMEANOR', false)::INTEGER AS complaint_type_misdemeanor,
    coalesce(complaint_type = 'VIOLATION', false)::INTEGER AS complaint_type_violation,
    * EXCLUDE (census_tract, borough, relative_data_year, complaint_type)
FROM abt_panel
