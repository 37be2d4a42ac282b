SELECT *,
       count(*) OVER (PARTITION BY sport, sex, measure) AS peers,
       cume_dist() OVER (PARTITION BY sport, sex, measure ORDER BY value) AS percentile
FROM observations
