SELECT
    cmplnt_num,
    CASE
        WHEN regexp_full_match(rpt_dt, '\d{1,2}/\d{1,2}/\d{4}') AND rpt_dt NOT LIKE '%0000'
            THEN try_strptime(rpt_dt, '%m/%d/%Y')::DATE
    END AS reported_on,
    cmplnt_fr_dt,
    law_cat_cd,
    borough,
    latitude,
    longitude,
    count(*) OVER (PARTITION BY cmplnt_num) AS report_count
FROM crime
QUALIFY row_number() OVER (
    PARTITION BY cmplnt_num
    ORDER BY
        reported_on DESC NULLS LAST,
        cmplnt_fr_dt DESC NULLS LAST,
        law_cat_cd DESC NULLS LAST,
        borough DESC NULLS LAST,
        latitude DESC NULLS LAST,
        longitude DESC NULLS LAST
) = 1
