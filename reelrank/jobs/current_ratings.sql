-- The latest rating of each user and movie in the log and the feed.
SELECT user_id, movie_id, rating, ts
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_feed)
WHERE rating IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
