SELECT dbn, outcome.school_name, cohort, total_grads_n, dropped_out_n, borough, census_tract, bin
FROM grad_outcomes AS outcome
JOIN hs_info USING (dbn)
WHERE census_tract <> ''
