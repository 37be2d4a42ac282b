WITH RECURSIVE entries AS (
    SELECT result_id, athlete_id, count(*) FILTER (trim(lower(medal), ' ') = 'gold') > 0 AS won
    FROM athlete_event_results
    WHERE result_id IS NOT NULL AND athlete_id IS NOT NULL
    GROUP BY result_id, athlete_id
), links AS (
    SELECT loser.athlete_id AS source, winner.athlete_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY loser.athlete_id) AS share
    FROM entries loser JOIN entries winner USING (result_id)
    WHERE winner.won AND NOT loser.won
    GROUP BY loser.athlete_id, winner.athlete_id
), athletes AS (
    SELECT athlete_id, count(*) FILTER (won) AS wins,
           athlete_id NOT IN (SELECT source FROM links) AS unbeaten
    FROM entries
    GROUP BY athlete_id
), ratings AS (
    SELECT athlete_id, wins, unbeaten, 0 AS step, 1::DOUBLE AS rating FROM athletes
    UNION ALL
    SELECT athlete_id, wins, unbeaten, step + 1,
           0.15 + 0.85 * (coalesce(received, 0) + avg(if(unbeaten, rating, 0)) OVER ())
    FROM ratings
    LEFT JOIN (SELECT target, sum(rating * share) AS received
               FROM ratings JOIN links ON source = athlete_id
               GROUP BY target) ON target = athlete_id
    WHERE step < 10
)
SELECT athlete_id, wins, rating FROM ratings WHERE step = 10
