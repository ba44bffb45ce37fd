SELECT borough, coalesce(COLUMNS('annual_dropped.*'), 0), coalesce(COLUMNS('annual_grad.*'), 0)
FROM (
    SELECT borough, measure || '_' || replace(relative_data_year::VARCHAR, '-', 'm') AS cell, total
    FROM borough_cohort_outcomes
    UNPIVOT INCLUDE NULLS (total FOR measure IN (annual_dropped_out_n, annual_grad_n))
)
PIVOT (
    sum(total) FOR cell IN (
        'annual_dropped_out_n_m4', 'annual_dropped_out_n_m3', 'annual_dropped_out_n_m2',
        'annual_dropped_out_n_m1', 'annual_dropped_out_n_0', 'annual_grad_n_m4', 'annual_grad_n_m3',
        'annual_grad_n_m2', 'annual_grad_n_m1', 'annual_grad_n_0'
    )
)
