SELECT grouping(sport, medal, sex, country_noc)::INTEGER AS rolled_up,
       sport, medal, sex, country_noc,
       count(*) AS pairs, count(DISTINCT athlete_id) AS athletes,
       avg(height) AS avg_height, avg(weight) AS avg_weight
FROM silver_pairs
GROUP BY CUBE (sport, medal, sex, country_noc)
HAVING count(*) > 0
