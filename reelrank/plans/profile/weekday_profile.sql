-- The number of facts and their mean rating per weekday and genre.
WITH facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id)
)
SELECT dayname(rating_date) AS weekday, genre, count(*) AS row_count, avg(rating) AS mean_rating
FROM facts WHERE ts IS NOT NULL GROUP BY weekday, genre
