SELECT sport, medal, sex, r.country_noc,
       avg(height) AS avg_height,
       avg(TRY_CAST(weight AS DOUBLE)) AS avg_weight,
       now() AS "timestamp"
FROM landed_silver_results r JOIN landed_silver_bio b USING (athlete_id)
GROUP BY sport, medal, sex, r.country_noc
