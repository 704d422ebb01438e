-- Dated ratings, one row per piece of the movie's genre list.
WITH facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id)
)
SELECT genre, user_id, movie_id, rating, ts, title,
       strftime(rating_date, '%Y%m%d') AS day_key, dayname(rating_date) AS weekday
FROM facts
