-- The seven latest dates with facts, and the number of ratings behind each.
WITH rated AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date
    FROM ratings JOIN movies USING (movie_id) WHERE genres IS NOT NULL
)
SELECT rating_date, dayname(rating_date) AS weekday, count(*) AS row_count
FROM rated WHERE ts IS NOT NULL GROUP BY rating_date ORDER BY rating_date DESC LIMIT 7
