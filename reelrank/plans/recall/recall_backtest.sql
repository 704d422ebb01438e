-- How many likes of the latest week the lists of the week before held.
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
    WHERE recency BETWEEN 8 AND 14 GROUP BY movie_id QUALIFY place <= 500
),
history AS (SELECT * FROM facts JOIN days USING (rating_date) WHERE recency > 7),
quality AS (
    SELECT movie_id, row_number() OVER (ORDER BY weekly.place)::INT AS place, week_rating
    FROM weekly
    WHERE movie_id IN (
        SELECT movie_id FROM history GROUP BY movie_id
        HAVING count(rating) > 0 AND 20 * count(*) FILTER (rating <= 1) <= count(rating)
    )
),
likes AS (
    SELECT DISTINCT user_id, movie_id FROM facts JOIN days USING (rating_date)
    WHERE recency <= 7 AND rating >= 4
)
SELECT 'weekly' AS list_name, (SELECT count(*) FROM weekly) AS list_size,
       count(*) AS like_count, count(place) AS hit_count,
       hit_count / nullif(like_count, 0) AS recall,
       count(DISTINCT user_id) FILTER (place > 0) / nullif(count(DISTINCT user_id), 0)
           AS user_hit_rate
FROM likes LEFT JOIN weekly USING (movie_id)
UNION ALL
SELECT 'quality' AS list_name, (SELECT count(*) FROM quality) AS list_size,
       count(*) AS like_count, count(place) AS hit_count,
       hit_count / nullif(like_count, 0) AS recall,
       count(DISTINCT user_id) FILTER (place > 0) / nullif(count(DISTINCT user_id), 0)
           AS user_hit_rate
FROM likes LEFT JOIN quality USING (movie_id)
