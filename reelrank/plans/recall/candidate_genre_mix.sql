-- Each genre's share of the weekly top 500 and of all facts.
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
listed AS (
    SELECT unnest(string_split(genres, '|')) AS genre FROM weekly JOIN movies USING (movie_id)
),
counts AS (
    SELECT genre, count(*) AS fact_count,
           (SELECT count(*) FROM listed WHERE listed.genre = facts.genre) AS candidate_count
    FROM facts GROUP BY genre
)
SELECT genre, candidate_count,
       100 * candidate_count / nullif(sum(candidate_count) OVER (), 0) AS candidate_pct,
       100 * fact_count / sum(fact_count) OVER () AS rating_pct
FROM counts
