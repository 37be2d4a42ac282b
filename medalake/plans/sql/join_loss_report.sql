WITH judged AS (
    SELECT trim(lower(sport), ' ') AS sport, athlete_id,
           (SELECT count(*) FROM athlete_bio b WHERE b.athlete_id = r.athlete_id) AS bio_rows,
           (SELECT count(*) FROM valid_bio b WHERE b.athlete_id = r.athlete_id) AS valid_rows
    FROM athlete_event_results r
)
SELECT sport,
       count(*) AS results,
       count(*) FILTER (athlete_id IS NULL) AS null_id,
       count(*) FILTER (athlete_id IS NOT NULL AND bio_rows = 0) AS unknown_id,
       count(*) FILTER (bio_rows > 0 AND valid_rows = 0) AS unusable,
       count(*) FILTER (valid_rows > 0) AS matched,
       sum(greatest(valid_rows - 1, 0))::BIGINT AS extra_pairs
FROM judged
GROUP BY sport
