SELECT * EXCLUDE (law_cat_cd, borough), law_cat_cd, borough
FROM crime
WHERE lower(law_cat_cd) = 'misdemeanor' AND lower(borough) = 'bronx'
