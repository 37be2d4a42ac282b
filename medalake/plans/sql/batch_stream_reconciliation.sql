WITH pairs AS (
    SELECT true AS in_batch, sport, medal, sex, r.country_noc,
           TRY_CAST(height AS DOUBLE) AS height, TRY_CAST(weight AS DOUBLE) AS weight
    FROM silver_results r JOIN silver_bio b USING (athlete_id)
    UNION ALL
    SELECT false, trim(lower(sport), ' '), trim(lower(medal), ' '), trim(lower(sex), ' '),
           trim(lower(b.country_noc), ' '), height, weight
    FROM athlete_event_results r JOIN valid_bio b USING (athlete_id)
)
SELECT sport, medal, sex, country_noc,
       count(*) FILTER (in_batch) AS batch_pairs,
       count(*) FILTER (NOT in_batch) AS stream_pairs,
       avg(height) FILTER (in_batch) AS batch_avg_height,
       avg(height) FILTER (NOT in_batch) AS stream_avg_height,
       avg(weight) FILTER (in_batch) AS batch_avg_weight,
       avg(weight) FILTER (NOT in_batch) AS stream_avg_weight
FROM pairs
GROUP BY sport, medal, sex, country_noc
