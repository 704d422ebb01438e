-- The 100 largest gravity scores of the hour from 2015-03-31 09:00 UTC.
WITH scored AS (
    SELECT movie_id, (sum(rating) - 1) / pow((max(ts) - min(ts)) / 3600 + 2, 1.8) AS hot_score
    FROM ratings JOIN movies USING (movie_id)
    WHERE ts BETWEEN 1427792400 AND 1427795999 GROUP BY movie_id
),
hot AS (
    SELECT movie_id, row_number() OVER (ORDER BY hot_score DESC NULLS LAST, movie_id)::INT AS place,
           hot_score
    FROM scored QUALIFY place <= 100
)
SELECT * FROM hot
