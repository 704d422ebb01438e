-- Every set of two or more movies liked by at least 20 users and one user in 2,000.
WITH RECURSIVE likes AS (
    SELECT DISTINCT user_id, movie_id FROM ratings JOIN movies USING (movie_id) WHERE rating >= 4
),
total AS (SELECT count(DISTINCT user_id) AS users FROM likes),
liked_sets AS (
    SELECT user_id, [movie_id] AS ids FROM likes
    QUALIFY count(*) OVER (PARTITION BY movie_id) >= 20
    UNION ALL
    SELECT user_id, list_append(ids, movie_id)
    FROM liked_sets JOIN likes USING (user_id)
    WHERE movie_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, movie_id)
        >= (SELECT greatest(20, users / 2000) FROM total)
)
SELECT array_to_string(ids, ',') AS movie_ids, len(ids)::INT AS set_size, count(*) AS user_count,
       count(*) / (SELECT users FROM total) AS support
FROM liked_sets WHERE len(ids) >= 2 GROUP BY ids
