WITH editions AS (
    SELECT sport, sex, measure, edition_year, count(*) AS n, avg(value) AS mean_value
    FROM (SELECT DISTINCT sport, sex, edition_year, athlete_id, measure, value FROM pair_values)
    WHERE edition_year IS NOT NULL
    GROUP BY sport, sex, measure, edition_year
)
SELECT sport, sex, measure, edition_year, n AS observations, mean_value,
       lag(edition_year) OVER series AS previous_year,
       lag(mean_value) OVER series AS previous_mean,
       sum(n * mean_value) OVER series / sum(n) OVER series AS moving_mean
FROM editions
WINDOW series AS (PARTITION BY sport, sex, measure ORDER BY edition_year RANGE 8 PRECEDING)
