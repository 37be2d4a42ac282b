WITH reduced AS (
    SELECT DISTINCT side, athlete_id,
           (nullif(trim(lower(sex), ' '), ''), if(isfinite(height), height, NULL),
            nullif(trim(lower(weight), ' '), ''),
            nullif(trim(lower(country_noc), ' '), '')) AS version
    FROM (
        SELECT 'landing' AS side, athlete_id, sex, height, weight, country_noc FROM landed_bio
        UNION ALL
        SELECT 'database', athlete_id, sex, TRY_CAST(height AS DOUBLE), weight, country_noc
        FROM athlete_bio
    )
    WHERE athlete_id IS NOT NULL
), counts AS (
    SELECT athlete_id,
           count(*) FILTER (side = 'landing') AS landing_versions,
           count(*) FILTER (side = 'database') AS database_versions,
           count(DISTINCT version) AS versions
    FROM reduced
    GROUP BY athlete_id
)
SELECT athlete_id,
       CASE WHEN database_versions = 0 THEN 'only_landing'
            WHEN landing_versions = 0 THEN 'only_database'
            WHEN landing_versions = versions AND database_versions = versions THEN 'same'
            ELSE 'different'
       END AS status,
       landing_versions, database_versions
FROM counts
