WITH pairs AS (
    SELECT greatest(r.landed_on, b.landed_on) AS paired_on, sport, medal, sex, r.country_noc,
           height, TRY_CAST(weight AS DOUBLE) AS weight
    FROM landed_silver_results r JOIN landed_silver_bio b USING (athlete_id)
)
SELECT DISTINCT paired_on AS landed_on, sport, medal, sex, country_noc,
       count(*) OVER so_far AS pairs,
       avg(height) FILTER (isfinite(height)) OVER so_far AS avg_height,
       avg(weight) FILTER (isfinite(weight)) OVER so_far AS avg_weight
FROM pairs
WINDOW so_far AS (PARTITION BY sport, medal, sex, country_noc ORDER BY paired_on)
