WITH results AS (
    SELECT date_trunc('hour', event_time) AS window_start,
           trim(lower(COLUMNS(['country_noc', 'medal'])), ' '),
           broker_ts > event_time + INTERVAL 2 HOURS AS is_late
    FROM decoded_results
    WHERE has_payload
)
SELECT window_start, country_noc,
       count(*) FILTER (NOT is_late) AS on_time,
       count(*) FILTER (NOT is_late AND medal = 'gold') AS gold,
       count(*) FILTER (NOT is_late AND medal = 'silver') AS silver,
       count(*) FILTER (NOT is_late AND medal = 'bronze') AS bronze,
       count(*) FILTER (is_late) AS late
FROM results
GROUP BY window_start, country_noc
