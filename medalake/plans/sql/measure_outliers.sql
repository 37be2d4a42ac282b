SELECT *,
       quantile_disc(value, 0.25) OVER peers AS q1,
       quantile_disc(value, 0.75) OVER peers AS q3
FROM observations
WINDOW peers AS (PARTITION BY sport, sex, measure)
QUALIFY value < q1 - 3 * (q3 - q1) OR value > q3 + 3 * (q3 - q1)
