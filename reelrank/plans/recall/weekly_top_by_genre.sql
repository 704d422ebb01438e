-- Each genre's ten largest rating sums over the seven latest dates.
WITH facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id)
),
days AS (
    SELECT rating_date, row_number() OVER (ORDER BY rating_date DESC) AS recency
    FROM facts WHERE rating_date IS NOT NULL GROUP BY rating_date
),
genre_lists AS (
    SELECT genre, movie_id,
           row_number() OVER (
               PARTITION BY genre ORDER BY sum(rating) DESC NULLS LAST, movie_id
           )::INT AS place,
           title, sum(rating) AS week_rating
    FROM facts JOIN days USING (rating_date)
    WHERE recency <= 7 GROUP BY genre, movie_id, title QUALIFY place <= 10
)
SELECT * FROM genre_lists
