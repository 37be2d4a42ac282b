SELECT sport, medal, sex, r.country_noc,
       avg(TRY_CAST(height AS DOUBLE)) AS avg_height,
       avg(TRY_CAST(weight AS DOUBLE)) AS avg_weight,
       now() AS "timestamp"
FROM silver_results r JOIN silver_bio b USING (athlete_id)
GROUP BY sport, medal, sex, r.country_noc
