-- The 500 largest plain rating sums over the seven latest dates.
WITH rated AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date
    FROM ratings JOIN movies USING (movie_id)
),
days AS (
    SELECT rating_date, row_number() OVER (ORDER BY rating_date DESC) AS recency
    FROM rated WHERE rating_date IS NOT NULL GROUP BY rating_date
),
weekly AS (
    SELECT movie_id,
           row_number() OVER (ORDER BY sum(rating) DESC NULLS LAST, movie_id)::INT AS place,
           sum(rating) AS week_rating
    FROM rated JOIN days USING (rating_date)
    WHERE recency <= 7 GROUP BY movie_id QUALIFY place <= 500
)
SELECT * FROM weekly
