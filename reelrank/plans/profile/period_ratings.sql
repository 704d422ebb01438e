-- Ratings of known movies from 23 through 29 June 1996, with their calendar columns.
WITH rated AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date
    FROM ratings JOIN movies USING (movie_id)
)
SELECT user_id, movie_id, rating, ts, title, genres, rating_date,
       strftime(rating_date, '%Y%m%d') AS day_key, dayname(rating_date) AS weekday
FROM rated WHERE rating_date BETWEEN '1996-06-23' AND '1996-06-29'
