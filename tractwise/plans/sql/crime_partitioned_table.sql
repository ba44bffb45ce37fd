SELECT nullif(law_cat_cd, '') AS law_cat_cd, nullif(borough, '') AS borough, count(*) AS row_count
FROM crime
GROUP BY 1, 2
