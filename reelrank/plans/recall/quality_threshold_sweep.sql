-- The weekly candidates kept and removed by each setting of the quality filter.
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
settings AS (
    SELECT bad_max, unnest([1, 2, 5, 10]) AS max_pct
    FROM (SELECT unnest([0.5, 1.0, 1.5, 2.0]::DOUBLE[]) AS bad_max)
),
kept AS (
    SELECT bad_max, max_pct, movie_id
    FROM weekly JOIN ratings USING (movie_id) JOIN settings ON rating IS NOT NULL
    GROUP BY bad_max, max_pct, movie_id
    HAVING 100 * count(*) FILTER (rating <= bad_max) <= max_pct * count(*)
)
SELECT bad_max, max_pct, count(movie_id) AS kept_count,
       (SELECT count(*) FROM weekly) - count(movie_id) AS removed_count
FROM settings LEFT JOIN kept USING (bad_max, max_pct)
GROUP BY bad_max, max_pct
