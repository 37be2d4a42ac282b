WITH sent AS (
    SELECT computed_at, count(*) AS copies,
           computed_at = min(computed_at) OVER same_group AS is_new
    FROM published_snapshots
    GROUP BY computed_at, sport, medal, sex, country_noc
    WINDOW same_group AS (PARTITION BY sport, medal, sex, country_noc)
), snapshots AS (
    SELECT computed_at, sum(copies)::BIGINT AS messages, count(*) AS groups,
           count(*) FILTER (is_new) AS new_groups
    FROM sent
    GROUP BY computed_at
)
SELECT *, (sum(new_groups) OVER (ORDER BY computed_at) - groups)::BIGINT AS missing_groups
FROM snapshots
