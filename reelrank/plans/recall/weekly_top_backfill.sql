-- For every date, the top 500 over that date and the six dates with data before it.
WITH facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id)
),
days AS (
    SELECT rating_date, row_number() OVER (ORDER BY rating_date DESC) AS recency
    FROM facts WHERE rating_date IS NOT NULL GROUP BY rating_date
),
lists AS (
    SELECT last_day.rating_date AS as_of, movie_id,
           row_number() OVER (
               PARTITION BY last_day.rating_date ORDER BY sum(rating) DESC NULLS LAST, movie_id
           )::INT AS place,
           sum(rating) AS week_rating
    FROM facts
    JOIN days USING (rating_date)
    JOIN days AS last_day ON days.recency BETWEEN last_day.recency AND last_day.recency + 6
    GROUP BY last_day.rating_date, movie_id QUALIFY place <= 500
)
SELECT * FROM lists
