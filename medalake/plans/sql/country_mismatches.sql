SELECT r.country_noc AS entered_for, b.country_noc AS registered_in,
       count(DISTINCT athlete_id) AS athletes, count(*) AS results
FROM silver_results r
JOIN (SELECT DISTINCT athlete_id, country_noc FROM silver_bio) b USING (athlete_id)
WHERE entered_for <> registered_in AND entered_for <> '' AND registered_in <> ''
GROUP BY entered_for, registered_in
