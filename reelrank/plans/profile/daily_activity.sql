-- Volume on every calendar date between the first and the last rating.
WITH rated AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date
    FROM ratings JOIN movies USING (movie_id)
),
calendar AS (
    SELECT unnest(generate_series(min(rating_date), max(rating_date), INTERVAL 1 DAY))::DATE
        AS rating_date
    FROM rated
)
SELECT rating_date, dayname(rating_date) AS weekday, count(ts) AS row_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
       avg(rating) AS mean_rating,
       sum(count(ts)) OVER (ORDER BY rating_date ROWS 6 PRECEDING)::BIGINT AS week_rows
FROM calendar LEFT JOIN rated USING (rating_date)
GROUP BY rating_date
