-- The mean rating plus each movie's bias, after ten alternating fits of both biases.
WITH RECURSIVE rated AS (
    SELECT user_id, movie_id, rating, avg(rating) OVER () AS overall
    FROM ratings JOIN movies USING (movie_id) WHERE rating IS NOT NULL
),
movie_biases AS (
    SELECT 1 AS sweep, movie_id, sum(rating - overall) / (count(*) + 25) AS bias
    FROM rated GROUP BY movie_id
    UNION ALL
    SELECT sweep + 1, movie_id, sum(rating - overall - bias) / (count(*) + 25)
    FROM rated JOIN (
        SELECT sweep, user_id, sum(rating - overall - bias) / (count(*) + 10) AS bias
        FROM rated JOIN movie_biases USING (movie_id) WHERE sweep < 10 GROUP BY sweep, user_id
    ) USING (user_id)
    GROUP BY sweep, movie_id
)
SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating,
       any_value(overall + bias) AS adjusted_rating
FROM rated JOIN movie_biases USING (movie_id) WHERE sweep = 10 GROUP BY movie_id
