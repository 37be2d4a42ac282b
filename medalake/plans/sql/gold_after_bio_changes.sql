WITH register AS (
    SELECT athlete_id, sex, TRY_CAST(height AS DOUBLE) AS height,
           TRY_CAST(weight AS DOUBLE) AS weight
    FROM silver_bio ANTI JOIN latest_changes USING (athlete_id)
    UNION ALL
    SELECT athlete_id, trim(lower(sex), ' '), TRY_CAST(height AS DOUBLE), TRY_CAST(weight AS DOUBLE)
    FROM latest_changes
    WHERE change_type <> 'delete'
)
SELECT sport, medal, sex, country_noc,
       count(*) AS pairs,
       avg(height) FILTER (isfinite(height)) AS avg_height,
       avg(weight) FILTER (isfinite(weight)) AS avg_weight
FROM silver_results JOIN register USING (athlete_id)
GROUP BY sport, medal, sex, country_noc
