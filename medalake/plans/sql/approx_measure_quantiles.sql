SELECT sport, medal, sex, measure, count(*) AS value_count,
       list(value ORDER BY value)[(5 * count(*) + 99) // 100] AS p05,
       list(value ORDER BY value)[(50 * count(*) + 99) // 100] AS p50,
       list(value ORDER BY value)[(95 * count(*) + 99) // 100] AS p95
FROM pair_values
GROUP BY sport, medal, sex, measure
