-- All movies by number of rating rows, with the running share of those rows.
WITH counts AS (
    SELECT movie_id, count(user_id) AS rating_count
    FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY movie_id
)
SELECT movie_id, row_number() OVER by_count AS place, rating_count,
       100 * sum(rating_count) OVER by_count / nullif(sum(rating_count) OVER (), 0)
           AS cumulative_pct
FROM counts
WINDOW by_count AS (ORDER BY rating_count DESC, movie_id)
