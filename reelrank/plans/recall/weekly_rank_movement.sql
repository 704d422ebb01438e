-- This week's top 500 against the week before.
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
previous AS (
    SELECT movie_id,
           row_number() OVER (ORDER BY sum(rating) DESC NULLS LAST, movie_id)::INT AS place,
           sum(rating) AS week_rating
    FROM facts JOIN days USING (rating_date)
    WHERE recency BETWEEN 8 AND 14 GROUP BY movie_id QUALIFY place <= 500
)
SELECT movie_id, weekly.place, previous.place AS previous_place,
       CASE WHEN previous.place IS NULL THEN 'new'
            WHEN weekly.place IS NULL THEN 'dropped'
            WHEN weekly.place < previous.place THEN 'up'
            WHEN weekly.place > previous.place THEN 'down'
            ELSE 'same' END AS movement
FROM weekly FULL JOIN previous USING (movie_id)
