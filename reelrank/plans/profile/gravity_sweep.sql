-- The top 100 of the hour from 2015-03-31 09:00 UTC at three gravities.
WITH scored AS (
    SELECT gravity, movie_id,
           (sum(rating) - 1) / pow((max(ts) - min(ts)) / 3600 + 2, gravity) AS hot_score
    FROM (SELECT *, unnest([1.2, 1.8, 2.4]::DOUBLE[]) AS gravity FROM ratings)
    JOIN movies USING (movie_id)
    WHERE ts BETWEEN 1427792400 AND 1427795999 GROUP BY gravity, movie_id
)
SELECT gravity, movie_id,
       row_number() OVER (
           PARTITION BY gravity ORDER BY hot_score DESC NULLS LAST, movie_id
       )::INT AS place,
       hot_score
FROM scored QUALIFY place <= 100
