-- The result messages that the running averages lose, each with the first reason that applies.
SELECT partition_no, msg_offset,
       CASE WHEN coalesce(value, '') = '' THEN 'empty'
            WHEN stripped IS NULL AND payload IS NOT NULL THEN 'damaged_by_repair'
            WHEN stripped IS NULL THEN 'malformed'
            WHEN athlete_id IS NULL THEN 'bad_id'
            WHEN registered IS NULL THEN 'unknown_athlete'
            ELSE 'unusable_measures'
       END AS reason,
       value
FROM stripped_results
LEFT JOIN (SELECT DISTINCT athlete_id, true AS registered FROM athlete_bio) USING (athlete_id)
ANTI JOIN valid_bio USING (athlete_id)
