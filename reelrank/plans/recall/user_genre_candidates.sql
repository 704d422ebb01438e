-- Every user's first ten unrated movies on the weekly list of their favourite genre.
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
    WHERE recency <= 7 GROUP BY genre, movie_id, title QUALIFY place <= 500
),
favourites AS (
    SELECT user_id, genre FROM facts WHERE rating IS NOT NULL GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sum(rating) DESC, genre) = 1
),
unseen AS (
    SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY genre_lists.place)::INT AS place,
           genre, week_rating
    FROM favourites JOIN genre_lists USING (genre) ANTI JOIN ratings USING (user_id, movie_id)
)
SELECT * FROM unseen WHERE place <= 10
