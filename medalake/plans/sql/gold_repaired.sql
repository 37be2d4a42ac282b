WITH athletes AS (
    SELECT DISTINCT athlete_id, height_cm, weight_kg,
           trim(lower(COLUMNS(* EXCLUDE (athlete_id, height_cm, weight_kg))), ' ')
    FROM repaired_bio
), pairs AS (
    SELECT sport, medal, sex, r.country_noc,
           if(isfinite(TRY_CAST(b.height AS DOUBLE)), TRY_CAST(b.height AS DOUBLE), NULL) AS height,
           if(height_cm BETWEEN 120 AND 230, height_cm, NULL) AS repaired_height,
           if(isfinite(TRY_CAST(b.weight AS DOUBLE)), TRY_CAST(b.weight AS DOUBLE), NULL) AS weight,
           if(weight_kg BETWEEN 25 AND 220, weight_kg, NULL) AS repaired_weight
    FROM silver_results r JOIN athletes b USING (athlete_id)
)
SELECT sport, medal, sex, country_noc, count(*) AS pairs,
       count(COLUMNS('.*[hw]eight')) AS "count_\0",
       avg(COLUMNS('.*[hw]eight')) AS "avg_\0"
FROM pairs
GROUP BY sport, medal, sex, country_noc
