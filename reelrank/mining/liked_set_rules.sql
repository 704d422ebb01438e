-- For each frequent set and member, how often liking the other members means liking it too.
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
),
counted AS (SELECT ids, count(*) AS user_count FROM liked_sets GROUP BY ids),
rules AS (SELECT *, unnest(ids) AS movie_id FROM counted WHERE len(ids) >= 2)
SELECT array_to_string(premise.ids, ',') AS liked_ids, movie_id, rules.user_count,
       rules.user_count / premise.user_count AS confidence,
       rules.user_count / premise.user_count * (SELECT users FROM total) / alone.user_count AS lift
FROM rules
JOIN counted AS premise ON premise.ids = [id FOR id IN rules.ids IF id <> movie_id]
JOIN counted AS alone ON alone.ids = [movie_id]
WHERE 2 * rules.user_count >= premise.user_count
