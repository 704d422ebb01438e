-- Twenty damped steps of a walk along each user's consecutive ratings.
WITH RECURSIVE visits AS (
    SELECT DISTINCT user_id, ts, movie_id FROM ratings JOIN movies USING (movie_id)
    WHERE ts IS NOT NULL
),
nodes AS (SELECT movie_id, count(*) OVER () AS n FROM visits GROUP BY movie_id),
moves AS (
    SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS next_id
    FROM visits QUALIFY next_id <> movie_id
),
edges AS (
    SELECT movie_id, next_id, count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
    FROM moves GROUP BY movie_id, next_id
),
walk AS (
    SELECT 0 AS step, movie_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, movie_id,
           0.15 / n + 0.85 * (coalesce(received, 0) + coalesce(
               (SELECT sum(score) FROM walk ANTI JOIN edges USING (movie_id)), 0
           ) / n)
    FROM walk JOIN nodes USING (movie_id)
    LEFT JOIN (
        SELECT next_id AS movie_id, sum(score * share) AS received
        FROM walk JOIN edges USING (movie_id) GROUP BY next_id
    ) USING (movie_id)
    WHERE step < 20
)
SELECT movie_id, score FROM walk WHERE step = 20
