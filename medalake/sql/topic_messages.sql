-- The messages of both topics. Their JSON object, or null, is given as each repair yields it.
SELECT topic, partition_no, msg_offset,
       make_timestamp(epoch_us(m.broker_ts)) AS broker_ts,
       decode(msg_key) AS key,
       decode(msg_value) AS value,
       octet_length(msg_value) AS value_bytes,
       TRY_CAST(value AS JSON) AS outer_json,
       if(json_type(outer_json) = 'VARCHAR', TRY_CAST(outer_json ->> '$' AS JSON), outer_json)
           AS inner_json,
       if(json_type(inner_json) = 'OBJECT', inner_json, NULL) AS payload,
       TRY_CAST(regexp_replace(replace(value, '\', ''), '^"|"$', '', 'g') AS JSON) AS stripped_json,
       if(json_type(stripped_json) = 'OBJECT', stripped_json, NULL) AS stripped
FROM (
    SELECT 'result_messages' AS topic, * FROM result_messages
    UNION ALL BY NAME
    SELECT 'summary_messages' AS topic, * FROM summary_messages
) m
