-- The week's 500 best means, each padded with 25 ratings at the overall mean.
WITH rated AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date
    FROM ratings JOIN movies USING (movie_id) WHERE rating IS NOT NULL
),
days AS (
    SELECT rating_date, row_number() OVER (ORDER BY rating_date DESC) AS recency
    FROM rated WHERE rating_date IS NOT NULL GROUP BY rating_date
),
kept AS (SELECT * FROM rated JOIN days USING (rating_date) WHERE recency <= 7),
scored AS (
    SELECT movie_id, count(*) AS rating_count, avg(rating) AS mean_rating,
           (sum(rating) + 25 * (SELECT avg(rating) FROM kept)) / (count(*) + 25) AS damped_mean
    FROM kept GROUP BY movie_id
)
SELECT movie_id, row_number() OVER (ORDER BY damped_mean DESC, movie_id)::INT AS place,
       rating_count, mean_rating, damped_mean
FROM scored QUALIFY place <= 500
