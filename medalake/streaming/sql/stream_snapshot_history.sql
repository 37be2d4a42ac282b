WITH days AS (
    SELECT DISTINCT broker_ts::DATE AS snapshot_date FROM stripped_results
)
SELECT snapshot_date, sport, medal, sex, country_noc,
       count(*) AS pairs, avg(height) AS avg_height, avg(weight) AS avg_weight
FROM stripped_results
JOIN valid_bio USING (athlete_id)
JOIN days ON broker_ts::DATE <= snapshot_date
GROUP BY snapshot_date, sport, medal, sex, country_noc
