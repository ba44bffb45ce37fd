WITH readings AS (
    SELECT
        line_id,
        [nullif(field, '') FOR field IN fields] AS texts,
        [
            CASE WHEN regexp_full_match(field, ' *[+-]?\d+ *') THEN try_cast(field AS INTEGER) END
            FOR field IN fields
        ] AS integers,
        [
            CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN try_cast(field AS DOUBLE) END
            FOR field IN fields
        ] AS decimals
    FROM split_lines
    WHERE feed = 'census' AND line_no <> 1 AND text <> ''
)
SELECT
    line_id,
    texts[1] AS censustract, texts[2] AS county, texts[3] AS borough, integers[4] AS totalpop,
    integers[5] AS men, integers[6] AS women, decimals[7] AS hispanic, decimals[8] AS white,
    decimals[9] AS black, decimals[10] AS native, decimals[11] AS asian, integers[12] AS citizen,
    integers[13] AS income, integers[14] AS incomeerr, integers[15] AS incomepercap,
    integers[16] AS incomepercaperr, decimals[17] AS poverty, decimals[18] AS childpoverty,
    decimals[19] AS professional, decimals[20] AS service, decimals[21] AS office,
    decimals[22] AS construction, decimals[23] AS production, decimals[24] AS drive,
    decimals[25] AS carpool, decimals[26] AS transit, decimals[27] AS walk,
    decimals[28] AS othertransp, decimals[29] AS workathome, decimals[30] AS meancommute,
    integers[31] AS employed, decimals[32] AS privatework, decimals[33] AS publicwork,
    decimals[34] AS selfemployed, decimals[35] AS familywork, decimals[36] AS unemployment
FROM readings
