-- Ratings of known movies with their date key and weekday.
WITH rated AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date
    FROM ratings JOIN movies USING (movie_id)
)
SELECT user_id, movie_id, rating, ts, title, genres,
       strftime(rating_date, '%Y%m%d') AS day_key, dayname(rating_date) AS weekday
FROM rated
