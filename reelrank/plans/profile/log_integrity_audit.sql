-- Seventeen counts of nulls, unknown movies and repeats.
WITH ratings_checks AS (
    SELECT 'ratings' AS table_name, count(*) AS total, count(*) - count(rating) AS null_value,
           count(*) - count(ts) AS null_ts,
           count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
           count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS extra_copies,
           count(*) - count(DISTINCT (user_id, movie_id)) AS extra_pair_rows
    FROM ratings
),
movie_tags_checks AS (
    SELECT 'movie_tags' AS table_name, count(*) AS total, count(*) - count(tag) AS null_value,
           count(*) - count(ts) AS null_ts,
           count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie,
           count(*) - count(DISTINCT (user_id, movie_id, tag, ts)) AS extra_copies,
           count(*) - count(DISTINCT (user_id, movie_id)) AS extra_pair_rows
    FROM movie_tags
),
movies_checks AS (
    SELECT 'movies' AS table_name, count(*) AS total, count(*) - count(title) AS null_title,
           count(*) - count(genres) AS null_genres,
           count(*) FILTER (
               list_contains(pieces, '') OR len(list_distinct(pieces)) < len(pieces)
           ) AS odd_genres,
           count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM ratings)) AS never_rated
    FROM (SELECT *, string_split(genres, '|') AS pieces FROM movies)
)
SELECT * FROM ratings_checks
UNPIVOT (row_count FOR check_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM movie_tags_checks
UNPIVOT (row_count FOR check_name IN (COLUMNS(* EXCLUDE table_name)))
UNION ALL
SELECT * FROM movies_checks
UNPIVOT (row_count FOR check_name IN (COLUMNS(* EXCLUDE table_name)))
