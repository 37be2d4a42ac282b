-- Every result message as the streaming job reads it, after deleting backslashes and outer quotes.
SELECT *,
       TRY_CAST(regexp_extract(stripped -> 'athlete_id', '^-?\d+$') AS BIGINT) AS athlete_id,
       stripped ->> 'sport' AS sport,
       stripped ->> 'medal' AS medal
FROM topic_messages
WHERE topic = 'result_messages'
