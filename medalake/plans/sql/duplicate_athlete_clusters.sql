-- DuckDB's levenshtein counts bytes, so the single edit is looked for at every position instead.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.athlete_id AS source, b.athlete_id AS target
    FROM silver_bio a JOIN silver_bio b USING (born, country_noc)
    WHERE a.athlete_id <> b.athlete_id
      AND a.full_name <> '' AND b.full_name <> '' AND born <> '' AND country_noc <> ''
      AND list_bool_or([a.full_name[:i] = b.full_name[:i]
                        AND (a.full_name[i + 2:] IN (b.full_name[i + 1:], b.full_name[i + 2:])
                             OR a.full_name[i + 1:] = b.full_name[i + 2:])
                        FOR i IN range(length(a.full_name) + 1)])
), reached(athlete_id, other) AS (
    SELECT athlete_id, athlete_id FROM silver_bio WHERE athlete_id IS NOT NULL
    UNION
    SELECT athlete_id, target FROM reached JOIN links ON source = other
)
SELECT athlete_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY athlete_id
