-- Totals per date and movie over the log and the feed's distinct events.
WITH all_ratings AS (
    SELECT * FROM ratings UNION ALL BY NAME SELECT DISTINCT * FROM rating_feed
)
SELECT make_timestamp(ts * 1000000)::DATE AS rating_date, movie_id, count(rating) AS rating_count,
       count(*) FILTER (rating <= 1) AS bad_count, sum(rating) AS rating_sum
FROM all_ratings WHERE ts IS NOT NULL GROUP BY rating_date, movie_id
