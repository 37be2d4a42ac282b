-- The distinct cleaned rows of the athlete export, each with the day it first landed.
SELECT min(landed_on) AS landed_on, athlete_id, height,
       trim(lower(COLUMNS(* EXCLUDE (landed_on, athlete_id, height))), ' ')
FROM landed_bio
GROUP BY ALL
