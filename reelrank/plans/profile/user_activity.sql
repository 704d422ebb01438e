-- Every user's totals, and their runs of ratings without a pause over half an hour.
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM ratings
)
SELECT user_id, count(*) AS row_count, count(DISTINCT movie_id) AS movie_count,
       avg(rating) AS mean_rating, count(*) FILTER (rating <= 1) AS bad_count,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts // 86400) AS active_days,
       count(ts) FILTER (pause IS NULL OR pause > 1800) AS session_count
FROM paused GROUP BY user_id
