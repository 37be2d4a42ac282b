WITH athletes AS (
    SELECT sport, medal, sex, country_noc, avg(DISTINCT height) AS height,
           avg(DISTINCT weight) AS weight
    FROM silver_pairs
    GROUP BY sport, medal, sex, country_noc, athlete_id
)
SELECT sport, medal, sex, country_noc,
       count(*) AS athletes, count(height) AS with_height, count(weight) AS with_weight,
       avg(height) AS avg_height, avg(weight) AS avg_weight
FROM athletes
GROUP BY sport, medal, sex, country_noc
