WITH counted AS (
    SELECT *, make_timestamp(epoch_us(changed_at)) AS valid_from,
           if(change_type = 'delete', NULL, [sex, height, weight, country_noc]) AS state
    FROM athlete_bio_changes
    WHERE athlete_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete_id, changed_at ORDER BY change_id DESC) = 1
), effective AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY athlete_id ORDER BY valid_from)
)
SELECT athlete_id, valid_from,
       lead(valid_from) OVER (PARTITION BY athlete_id ORDER BY valid_from) AS valid_to,
       sex, height, weight, country_noc
FROM effective
QUALIFY state IS NOT NULL
