WITH delays AS (
    SELECT broker_ts::DATE AS arrival_date,
           floor((epoch_us(broker_ts) - epoch_us(recorded_at)) / 1000)::BIGINT AS delay
    FROM decoded_results
), days AS (
    SELECT arrival_date, count(*) AS messages, count(delay) AS timed,
           count(*) FILTER (delay < 0) AS ahead,
           list(delay ORDER BY delay NULLS LAST) AS ascending
    FROM delays
    GROUP BY arrival_date
)
SELECT arrival_date, messages, timed, ahead,
       ascending[(timed + 1) // 2] AS p50_ms,
       ascending[(99 * timed + 99) // 100] AS p99_ms,
       ascending[timed] AS max_ms
FROM days
