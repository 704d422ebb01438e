-- Each movie's five cleaned tags with the most distinct users.
WITH counts AS (
    SELECT movie_id, lower(trim(tag, ' ')) AS tag, count(DISTINCT user_id) AS user_count
    FROM movie_tags JOIN movies USING (movie_id) GROUP BY 1, 2
)
SELECT movie_id, tag,
       row_number() OVER (PARTITION BY movie_id ORDER BY user_count DESC, tag)::INT AS place,
       user_count
FROM counts WHERE tag <> '' QUALIFY place <= 5
