-- One row per rating of a known movie and piece of its genre list.
WITH facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id)
)
SELECT rating_date, dayname(rating_date) AS weekday, ts, user_id, movie_id, title, genre, rating
FROM facts
