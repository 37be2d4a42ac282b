WITH gaps AS (
    SELECT key, broker_ts, value_bytes,
           broker_ts > lag(broker_ts)
               OVER (PARTITION BY key ORDER BY broker_ts) + INTERVAL 30 MINUTES AS starts
    FROM topic_messages
    WHERE topic = 'result_messages' AND key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY key ORDER BY broker_ts) AS session
    FROM gaps
)
SELECT key, min(broker_ts) AS first_ts, max(broker_ts) AS last_ts,
       count(*) AS messages, sum(coalesce(value_bytes, 0))::BIGINT AS payload_bytes
FROM numbered
GROUP BY key, session
