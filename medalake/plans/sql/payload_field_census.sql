WITH fields AS (
    SELECT topic, broker_ts, payload, unnest(list_distinct(json_keys(payload))) AS field_name
    FROM topic_messages
)
SELECT topic, field_name,
       CASE json_type(payload, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array'
           ELSE 'number'
       END AS json_type,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM fields
GROUP BY ALL
