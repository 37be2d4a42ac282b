WITH recovered AS (
    SELECT partition_no, msg_offset,
           coalesce(payload ->> 'athlete_id', payload ->> 'Athlete_ID') AS id_text,
           TRY_CAST(regexp_extract(id_text, '^[+-]?\d+$') AS BIGINT) AS athlete_id,
           payload ->> 'sport' AS sport,
           payload ->> 'medal' AS medal
    FROM lost_messages JOIN stripped_results USING (partition_no, msg_offset)
    WHERE reason IN ('damaged_by_repair', 'bad_id')
)
SELECT partition_no, msg_offset, athlete_id, sport, medal, sex, country_noc, height, weight
FROM recovered JOIN valid_bio USING (athlete_id)
