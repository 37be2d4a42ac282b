WITH measures AS (
    SELECT country_noc, measure, coalesce(text, '') AS text, TRY_CAST(text AS DOUBLE) AS number,
           if(measure = 'height', number BETWEEN 120 AND 230, number BETWEEN 25 AND 220) AS in_range
    FROM silver_bio UNPIVOT INCLUDE NULLS (text FOR measure IN (height, weight))
)
SELECT country_noc, measure,
       count(*) AS row_count,
       count(*) FILTER (text = '') AS missing,
       count(*) FILTER (text <> '' AND number IS NULL) AS unreadable,
       count(*) FILTER (NOT in_range) AS implausible,
       count(*) FILTER (in_range) AS plausible
FROM measures
GROUP BY country_noc, measure
