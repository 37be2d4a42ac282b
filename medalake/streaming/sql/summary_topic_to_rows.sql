SELECT stripped ->> 'sport' AS sport,
       stripped ->> 'medal' AS medal,
       stripped ->> 'sex' AS sex,
       stripped ->> 'noc_country' AS noc_country,
       stripped ->> 'avg_height' AS avg_height,
       stripped ->> 'avg_weight' AS avg_weight,
       stripped ->> 'timestamp' AS "timestamp"
FROM topic_messages
WHERE topic = 'summary_messages'
