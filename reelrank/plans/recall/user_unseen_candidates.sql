-- Every user's first ten quality candidates without a rating row of theirs.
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
),
quality AS (
    SELECT movie_id, row_number() OVER (ORDER BY weekly.place)::INT AS place, week_rating
    FROM weekly
    WHERE movie_id IN (
        SELECT movie_id FROM facts GROUP BY movie_id
        HAVING count(rating) > 0 AND 20 * count(*) FILTER (rating <= 1) <= count(rating)
    )
),
offers AS (
    SELECT user_id, unnest((SELECT list(movie_id) FROM quality)) AS movie_id
    FROM (SELECT DISTINCT user_id FROM ratings)
),
unseen AS (
    SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY quality.place)::INT AS place,
           week_rating
    FROM offers JOIN quality USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
)
SELECT * FROM unseen WHERE place <= 10
