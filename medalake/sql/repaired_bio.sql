-- Every register row with its measures in centimetres and kilograms, however they were written.
WITH texts AS (
    SELECT *, trim(lower(height), ' ') AS h, trim(lower(weight), ' ') AS w
    FROM athlete_bio
), numbers AS (
    SELECT *,
           [replace(n, ',', '.')::DOUBLE FOR n IN regexp_extract_all(h, '\d+([.,]\d+)?')] AS hs,
           [replace(n, ',', '.')::DOUBLE FOR n IN regexp_extract_all(w, '\d+([.,]\d+)?')] AS ws
    FROM texts
), readings AS (
    SELECT * EXCLUDE (h, w, hs, ws),
           CASE WHEN isfinite(TRY_CAST(h AS DOUBLE)) THEN TRY_CAST(h AS DOUBLE)
                WHEN regexp_full_match(h, '\d+([.,]\d+)?( ?(cm|m))?') THEN hs[1]
                WHEN regexp_full_match(h, '\d+''\d+"') THEN (hs[1] * 12 + hs[2]) * 2.54
           END AS tall,
           CASE WHEN isfinite(TRY_CAST(w AS DOUBLE)) THEN TRY_CAST(w AS DOUBLE)
                WHEN regexp_full_match(w, '\d+([.,]\d+)?( ?kg)?') THEN ws[1]
                WHEN regexp_full_match(w, '\d+([.,]\d+)?(-|, )\d+([.,]\d+)?')
                    THEN (ws[1] + ws[2]) / 2
           END AS heavy
    FROM numbers
)
SELECT * EXCLUDE (tall, heavy),
       if(tall > 0, if(tall < 3, tall * 100, tall), NULL) AS height_cm,
       if(heavy > 0, heavy, NULL) AS weight_kg
FROM readings
