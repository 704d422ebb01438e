-- Each user's ten unrated movies with the largest summed similarity to their likes.
WITH likes AS (
    SELECT DISTINCT user_id, movie_id FROM ratings JOIN movies USING (movie_id) WHERE rating >= 4
),
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans FROM likes),
pairs AS (
    SELECT own.movie_id, other.movie_id AS neighbour_id, own.fans, other.fans AS neighbour_fans,
           count(*) AS shared_fans
    FROM sized AS own JOIN sized AS other USING (user_id)
    WHERE own.movie_id <> other.movie_id GROUP BY ALL HAVING shared_fans >= 3
),
neighbours AS (
    SELECT *, floor(shared_fans / sqrt(fans * neighbour_fans) * 1e9)::BIGINT AS units
    FROM pairs
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY shared_fans * shared_fans / neighbour_fans DESC, neighbour_id
    ) <= 10
),
scored AS (
    SELECT user_id, neighbour_id AS movie_id, sum(units) / 1e9 AS score, count(*) AS like_count
    FROM likes JOIN neighbours USING (movie_id) GROUP BY user_id, neighbour_id
)
SELECT user_id, movie_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS place,
       score, like_count
FROM scored ANTI JOIN ratings USING (user_id, movie_id) QUALIFY place <= 10
