-- A rule is its name, the number of rows that meet it, and the share of rows that may not.
WITH checks AS (
    SELECT 'athlete_bio' AS table_name, count(*) AS row_count, [
        ('has_id', count(athlete_id), 0.01),
        ('known_sex', count(*) FILTER (sex IN ('male', 'female')), 0.05),
        ('country_code', count(*) FILTER (regexp_full_match(country_noc, '[a-z]{3}')), 0.05),
        ('plausible_height',
         count(*) FILTER (TRY_CAST(height AS DOUBLE) BETWEEN 120 AND 230), 0.25),
        ('plausible_weight', count(*) FILTER (TRY_CAST(weight AS DOUBLE) BETWEEN 25 AND 220), 0.25)
    ] AS rules
    FROM silver_bio
    UNION ALL
    SELECT 'athlete_event_results', count(*), [
        ('has_contest', count(result_id), 0.01),
        ('identified', count(*) FILTER (athlete_id <> 1), 0.25),
        ('has_sport', count(*) FILTER (sport <> ''), 0.02),
        ('known_medal',
         count(*) FILTER (coalesce(medal, '') IN ('gold', 'silver', 'bronze', 'none', '')), 0.02),
        ('country_code', count(*) FILTER (regexp_full_match(country_noc, '[a-z]{3}')), 0.05)
    ]
    FROM silver_results
)
SELECT table_name, rule[1] AS expectation, row_count,
       row_count - rule[2] AS failed_rows,
       failed_rows <= row_count * rule[3] AS passed
FROM (SELECT *, unnest(rules) AS rule FROM checks)
