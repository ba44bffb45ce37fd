SELECT census_tract, panel.*, tract.* EXCLUDE (census_tract, borough)
FROM borough_year_panel AS panel
JOIN labelled_tracts AS tract ON panel.borough = tract.borough
