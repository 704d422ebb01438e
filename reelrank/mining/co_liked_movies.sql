-- Each movie's ten nearest movies by the cosine of their fans, given three shared fans.
WITH likes AS (
    SELECT DISTINCT user_id, movie_id FROM ratings JOIN movies USING (movie_id) WHERE rating >= 4
),
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS fans FROM likes),
pairs AS (
    SELECT own.movie_id, other.movie_id AS neighbour_id, own.fans, other.fans AS neighbour_fans,
           count(*) AS shared_fans
    FROM sized AS own JOIN sized AS other USING (user_id)
    WHERE own.movie_id <> other.movie_id GROUP BY ALL HAVING shared_fans >= 3
)
SELECT movie_id, neighbour_id,
       row_number() OVER (
           PARTITION BY movie_id
           ORDER BY shared_fans * shared_fans / neighbour_fans DESC, neighbour_id
       )::INT AS place,
       shared_fans, shared_fans / sqrt(fans * neighbour_fans) AS similarity
FROM pairs QUALIFY place <= 10
