-- The weekly top 500 with each movie's all-time share of bad ratings.
WITH facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id)
),
days AS (
    SELECT rating_date, row_number() OVER (ORDER BY rating_date DESC) AS recency
    FROM facts WHERE rating_date IS NOT NULL GROUP BY rating_date
),
weekly AS (
    SELECT movie_id,
           row_number() OVER (ORDER BY sum(rating) DESC NULLS LAST, movie_id)::INT AS place,
           sum(rating) AS week_rating
    FROM facts JOIN days USING (rating_date)
    WHERE recency <= 7 GROUP BY movie_id QUALIFY place <= 500
)
SELECT movie_id, place, week_rating, count(rating) AS rating_count,
       count(*) FILTER (rating <= 1) AS bad_count,
       100 * bad_count / nullif(rating_count, 0) AS bad_pct,
       rating_count > 0 AND 20 * bad_count <= rating_count AS passes
FROM weekly JOIN ratings USING (movie_id)
GROUP BY movie_id, place, week_rating
