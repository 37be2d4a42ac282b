-- Every result message with the typed fields of its unwrapped payload.
SELECT partition_no, msg_offset,
       TRY_CAST(regexp_extract(payload -> 'result_id', '^-?\d+$') AS BIGINT) AS result_id,
       TRY_CAST(regexp_extract(payload -> 'athlete_id', '^-?\d+$') AS BIGINT) AS athlete_id,
       payload ->> 'sport' AS sport,
       payload ->> 'medal' AS medal,
       payload ->> 'country_noc' AS country_noc,
       TRY_CAST(regexp_extract(payload -> 'edition_year', '^-?\d+$') AS INTEGER) AS edition_year,
       payload ->> 'event_name' AS event_name,
       payload ->> 'entry_name' AS entry_name,
       payload ->> 'pos' AS pos,
       if(json_type(payload, 'is_team') = 'BOOLEAN', (payload ->> 'is_team') = 'true', NULL)
           AS is_team,
       payload ->> 'timestamp' AS "timestamp",
       broker_ts,
       payload IS NOT NULL AS has_payload,
       try_strptime(regexp_extract("timestamp", '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z$'),
                    '%Y-%m-%dT%H:%M:%S.%gZ') AS recorded_at,
       coalesce(recorded_at, broker_ts) AS event_time
FROM topic_messages
WHERE topic = 'result_messages'
