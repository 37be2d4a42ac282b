-- Every silver result with each silver row of its athlete, and their finite measures.
SELECT athlete_id, sport, medal, sex, r.country_noc, edition_year,
       if(isfinite(TRY_CAST(b.height AS DOUBLE)), TRY_CAST(b.height AS DOUBLE), NULL) AS height,
       if(isfinite(TRY_CAST(b.weight AS DOUBLE)), TRY_CAST(b.weight AS DOUBLE), NULL) AS weight
FROM silver_results r JOIN silver_bio b USING (athlete_id)
