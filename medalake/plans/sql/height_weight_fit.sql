WITH fits AS (
    SELECT sport, sex, count(*) AS points, avg(weight / (height / 100) ^ 2) AS avg_bmi,
           regr_slope(weight, height) AS slope, regr_intercept(weight, height) AS intercept,
           corr(weight, height) AS correlation,
           count(*) >= 10 AND count(DISTINCT height) > 1 AND count(DISTINCT weight) > 1 AS can_fit
    FROM (SELECT DISTINCT sport, sex, athlete_id, height, weight FROM silver_pairs)
    WHERE height BETWEEN 120 AND 230 AND weight BETWEEN 25 AND 220
    GROUP BY sport, sex
)
SELECT sport, sex, points, avg_bmi,
       if(can_fit, COLUMNS(['slope', 'intercept', 'correlation']), NULL)
FROM fits
