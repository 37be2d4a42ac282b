WITH pairs AS (
    SELECT time_bucket(INTERVAL 6 HOURS, broker_ts) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start,
           trim(lower(sport), ' ') AS sport, trim(lower(sex), ' ') AS sex, height, weight
    FROM decoded_results JOIN valid_bio USING (athlete_id)
    WHERE isfinite(height) AND isfinite(weight)
)
SELECT window_start, sport, sex, count(*) AS pairs, avg(height) AS avg_height,
       avg(weight) AS avg_weight
FROM pairs
GROUP BY window_start, sport, sex
