-- The ratings that the weekly rule adds up, with their calendar columns.
WITH rated AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date
    FROM ratings JOIN movies USING (movie_id) WHERE genres IS NOT NULL
),
days AS (
    SELECT rating_date, row_number() OVER (ORDER BY rating_date DESC) AS recency
    FROM rated WHERE rating_date IS NOT NULL GROUP BY rating_date
)
SELECT user_id, movie_id, rating, ts, title, genres, rating_date,
       strftime(rating_date, '%Y%m%d') AS day_key, dayname(rating_date) AS weekday
FROM rated JOIN days USING (rating_date) WHERE recency <= 7
