-- One row per silver pair and finite measure.
SELECT * FROM silver_pairs UNPIVOT (value FOR measure IN (height, weight))
