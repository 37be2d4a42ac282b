SELECT * EXCLUDE landed_on, 'export' AS origin
FROM landed_silver_results
WHERE result_id IS NOT NULL
UNION ALL BY NAME
SELECT *, 'table' AS origin
FROM silver_results ANTI JOIN landed_silver_results USING (result_id)
