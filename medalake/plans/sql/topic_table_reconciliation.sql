WITH stored AS (
    SELECT CAST(result_id AS VARCHAR) AS key, count(*) AS n FROM athlete_event_results GROUP BY 1
), sent AS (
    SELECT decode(msg_key) AS key, count(*) AS n FROM result_messages GROUP BY 1
)
SELECT coalesce(stored.key, sent.key) AS key,
       coalesce(stored.n, 0) AS table_rows,
       coalesce(sent.n, 0) AS messages,
       CASE WHEN messages = 0 THEN 'unpublished'
            WHEN table_rows = 0 THEN 'unexpected'
            WHEN messages < table_rows THEN 'short'
            WHEN messages > table_rows THEN 'surplus'
            ELSE 'equal'
       END AS status
FROM stored FULL JOIN sent ON stored.key IS NOT DISTINCT FROM sent.key
