SELECT partition_no, msg_offset, broker_ts, broker_ts::DATE AS arrival_date, key, value
FROM topic_messages
WHERE topic = 'result_messages'
