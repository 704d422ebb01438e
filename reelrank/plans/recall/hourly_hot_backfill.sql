-- The 100 largest gravity scores of every hour.
WITH scored AS (
    SELECT ts // 3600 * 3600 AS hour_start, movie_id,
           (sum(rating) - 1) / pow((max(ts) - min(ts)) / 3600 + 2, 1.8) AS hot_score
    FROM ratings JOIN movies USING (movie_id)
    WHERE ts IS NOT NULL GROUP BY hour_start, movie_id
)
SELECT hour_start, movie_id,
       row_number() OVER (
           PARTITION BY hour_start ORDER BY hot_score DESC NULLS LAST, movie_id
       )::INT AS place,
       hot_score
FROM scored QUALIFY place <= 100
