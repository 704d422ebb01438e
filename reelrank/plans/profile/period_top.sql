-- The ten largest rating sums from 23 through 29 June 1996.
WITH sums AS (
    SELECT movie_id, coalesce(sum(rating), 0) AS rating_sum
    FROM ratings JOIN movies USING (movie_id)
    WHERE make_timestamp(ts * 1000000)::DATE BETWEEN '1996-06-23' AND '1996-06-29'
    GROUP BY movie_id
)
SELECT movie_id, (row_number() OVER (ORDER BY rating_sum DESC, movie_id) - 1)::INT AS slot,
       rating_sum
FROM sums QUALIFY slot < 10
