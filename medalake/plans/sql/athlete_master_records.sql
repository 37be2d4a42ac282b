WITH versions AS (
    SELECT athlete_id,
           nullif(trim(lower(full_name), ' '), '') AS full_name,
           nullif(trim(lower(sex), ' '), '') AS sex,
           nullif(trim(lower(born), ' '), '') AS born,
           nullif(trim(lower(country_noc), ' '), '') AS country_noc,
           if(height_cm BETWEEN 120 AND 230, height_cm, NULL) AS height_cm,
           if(weight_kg BETWEEN 25 AND 220, weight_kg, NULL) AS weight_kg,
           count(*) AS copies
    FROM repaired_bio
    WHERE athlete_id IS NOT NULL
    GROUP BY ALL
)
SELECT athlete_id,
       any_value(full_name ORDER BY copies DESC, full_name) AS full_name,
       any_value(sex ORDER BY copies DESC, sex) AS sex,
       any_value(born ORDER BY copies DESC, born) AS born,
       any_value(country_noc ORDER BY copies DESC, country_noc) AS country_noc,
       any_value(height_cm ORDER BY copies DESC, height_cm) AS height_cm,
       any_value(weight_kg ORDER BY copies DESC, weight_kg) AS weight_kg,
       count(*) AS versions
FROM versions
GROUP BY athlete_id
