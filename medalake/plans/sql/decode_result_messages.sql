SELECT * EXCLUDE (broker_ts, has_payload, recorded_at, event_time) FROM decoded_results
