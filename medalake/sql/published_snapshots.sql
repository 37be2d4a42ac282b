-- The summary messages that say when they were computed.
SELECT partition_no, msg_offset,
       payload ->> 'sport' AS sport,
       payload ->> 'medal' AS medal,
       payload ->> 'sex' AS sex,
       coalesce(payload ->> 'noc_country', payload ->> 'country_noc') AS country_noc,
       TRY_CAST(CAST(payload -> 'avg_height' AS VARCHAR) || '' AS DOUBLE) AS avg_height,
       TRY_CAST(CAST(payload -> 'avg_weight' AS VARCHAR) || '' AS DOUBLE) AS avg_weight,
       try_strptime(regexp_extract(payload ->> 'timestamp',
                                   '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z$'),
                    '%Y-%m-%dT%H:%M:%S.%gZ') AS computed_at
FROM topic_messages
WHERE topic = 'summary_messages' AND computed_at IS NOT NULL
