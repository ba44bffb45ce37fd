-- Complaints with their date and point read from text; null where that fails.
SELECT
    cmplnt_num,
    cmplnt_fr_dt AS date_text,
    lower(nullif(borough, '')) AS borough,
    nullif(law_cat_cd, '') AS complaint_type,
    CASE
        WHEN regexp_full_match(cmplnt_fr_dt, '\d{1,2}/\d{1,2}/\d{4}') AND cmplnt_fr_dt NOT LIKE '%0000'
            THEN year(try_strptime(cmplnt_fr_dt, '%m/%d/%Y'))::INTEGER
    END AS year,
    CASE
        WHEN regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN try_cast(latitude AS DOUBLE)
    END AS latitude,
    CASE
        WHEN regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN try_cast(longitude AS DOUBLE)
    END AS longitude
FROM crime
