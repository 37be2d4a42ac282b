WITH o AS (
    SELECT DISTINCT * REPLACE (trim(lower(o_orderstatus), ' ') AS o_orderstatus,
                               trim(lower(o_orderpriority), ' ') AS o_orderpriority)
    FROM orders
), c AS (
    SELECT DISTINCT * REPLACE (trim(lower(c_name), ' ') AS c_name,
                               trim(lower(c_mktsegment), ' ') AS c_mktsegment)
    FROM customer
)
SELECT o_orderpriority, o_orderstatus, c_mktsegment, c_nationkey,
       avg(o_totalprice) AS avg_o_totalprice, avg(c_acctbal) AS avg_c_acctbal, now() AS "timestamp"
FROM o JOIN c ON o_custkey = c_custkey
GROUP BY o_orderpriority, o_orderstatus, c_mktsegment, c_nationkey
