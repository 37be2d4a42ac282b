WITH in_force AS (
    SELECT m.athlete_id, sport, medal, change_type, sex, height, weight, c.country_noc
    FROM decoded_results m
    LEFT JOIN athlete_bio_changes c ON c.athlete_id = m.athlete_id
        AND epoch_us(changed_at) <= epoch_us(broker_ts)
    QUALIFY row_number() OVER (PARTITION BY partition_no, msg_offset
                               ORDER BY changed_at DESC, change_id DESC) = 1
), pairs AS (
    SELECT sport, medal, sex, country_noc, TRY_CAST(height AS DOUBLE) AS height,
           TRY_CAST(weight AS DOUBLE) AS weight
    FROM in_force
    WHERE change_type <> 'delete'
    UNION ALL
    SELECT sport, medal, b.sex, b.country_noc, b.height, b.weight
    FROM in_force JOIN valid_bio b USING (athlete_id)
    WHERE change_type IS NULL
)
SELECT sport, medal, sex, country_noc, count(*) AS pairs, avg(height) AS avg_height,
       avg(weight) AS avg_weight
FROM pairs
WHERE isfinite(height) AND isfinite(weight)
GROUP BY sport, medal, sex, country_noc
