WITH bronze AS (
    SELECT 'athlete_bio' AS table_name, athlete_id, [] AS others,
           [full_name, sex, born, height, weight, country_noc, description] AS texts
    FROM athlete_bio
    UNION ALL
    SELECT 'athlete_event_results', athlete_id, [result_id, edition_year, is_team::BIGINT],
           [sport, medal, country_noc, event_name, entry_name, pos]
    FROM athlete_event_results
), compared AS (
    SELECT *, [trim(lower(text), ' ') FOR text IN texts] AS cleaned FROM bronze
), counts AS (
    SELECT *
    FROM (VALUES ('athlete_bio'), ('athlete_event_results')) tables(table_name), LATERAL (
        SELECT count(*) AS bronze_rows,
               count(*) FILTER (texts IS DISTINCT FROM cleaned) AS changed_rows,
               count(DISTINCT (athlete_id, others, texts)) AS distinct_rows,
               count(DISTINCT (athlete_id, others, cleaned)) AS silver_rows,
               count(DISTINCT (others, cleaned)) FILTER (athlete_id IS NULL) AS null_id_rows,
               count(DISTINCT athlete_id) AS athletes
        FROM compared
        WHERE compared.table_name = tables.table_name
    )
)
SELECT table_name, bronze_rows, changed_rows,
       bronze_rows - distinct_rows AS exact_repeats, distinct_rows - silver_rows AS variant_repeats,
       silver_rows, null_id_rows, athletes
FROM counts
