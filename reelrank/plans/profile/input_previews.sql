-- The first five rows of each input, in ascending order with nulls last.
WITH numbered AS (
    SELECT 'ratings' AS table_name, *,
           row_number() OVER (ORDER BY user_id, movie_id, ts, rating) AS place
    FROM ratings
    UNION ALL BY NAME
    SELECT 'movies' AS table_name, *, row_number() OVER (ORDER BY movie_id) AS place
    FROM movies
    UNION ALL BY NAME
    SELECT 'movie_tags' AS table_name, *,
           row_number() OVER (ORDER BY user_id, movie_id, ts, tag) AS place
    FROM movie_tags
)
SELECT table_name, (place - 1)::INT AS slot, user_id, movie_id, rating, ts, title, genres, tag
FROM numbered WHERE place <= 5
