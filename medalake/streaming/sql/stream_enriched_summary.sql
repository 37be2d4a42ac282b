SELECT sport, medal, sex, country_noc, avg(height) AS avg_height, avg(weight) AS avg_weight,
       now() AS "timestamp"
FROM stripped_results JOIN valid_bio USING (athlete_id)
GROUP BY sport, medal, sex, country_noc
