-- Every date's top 500, filtered by the share of bad ratings up to that date.
WITH facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id)
),
days AS (
    SELECT rating_date, row_number() OVER (ORDER BY rating_date DESC) AS recency
    FROM facts WHERE rating_date IS NOT NULL GROUP BY rating_date
),
lists AS (
    SELECT last_day.rating_date AS as_of, movie_id,
           row_number() OVER (
               PARTITION BY last_day.rating_date ORDER BY sum(rating) DESC NULLS LAST, movie_id
           )::INT AS place,
           sum(rating) AS week_rating
    FROM facts
    JOIN days USING (rating_date)
    JOIN days AS last_day ON days.recency BETWEEN last_day.recency AND last_day.recency + 6
    GROUP BY last_day.rating_date, movie_id QUALIFY place <= 500
),
daily AS (
    SELECT movie_id, make_timestamp(ts * 1000000)::DATE AS rating_date,
           count(rating) AS rating_count, count(*) FILTER (rating <= 1) AS bad_count
    FROM ratings GROUP BY movie_id, rating_date
)
SELECT as_of, movie_id, row_number() OVER (PARTITION BY as_of ORDER BY lists.place)::INT AS place,
       week_rating, 100 * sum(bad_count) / sum(rating_count) AS bad_pct
FROM lists JOIN daily USING (movie_id)
WHERE rating_date <= as_of
GROUP BY as_of, movie_id, lists.place, week_rating
HAVING sum(rating_count) > 0 AND 20 * sum(bad_count) <= sum(rating_count)
