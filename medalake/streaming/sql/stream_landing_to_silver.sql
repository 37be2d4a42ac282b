SELECT * EXCLUDE landed_on FROM landed_silver_results
