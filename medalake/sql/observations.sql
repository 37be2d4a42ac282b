-- Each athlete's distinct values in each of their sports.
SELECT DISTINCT sport, sex, athlete_id, measure, value FROM pair_values
