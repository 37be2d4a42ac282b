WITH counted AS (
    SELECT * FROM published_snapshots
    QUALIFY row_number() OVER (PARTITION BY sport, medal, sex, country_noc, computed_at
                               ORDER BY partition_no DESC, msg_offset DESC) = 1
), starts AS (
    SELECT *, count(*) OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining
    FROM counted
    WINDOW in_order AS (PARTITION BY sport, medal, sex, country_noc ORDER BY computed_at)
    QUALIFY [avg_height, avg_weight] IS DISTINCT FROM lag([avg_height, avg_weight]) OVER in_order
)
SELECT sport, medal, sex, country_noc,
       computed_at AS valid_from, lead(computed_at) OVER by_start AS valid_to,
       avg_height, avg_weight,
       remaining - lead(remaining, 1, 0) OVER by_start AS snapshots
FROM starts
WINDOW by_start AS (PARTITION BY sport, medal, sex, country_noc ORDER BY computed_at)
