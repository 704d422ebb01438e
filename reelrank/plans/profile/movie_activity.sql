-- All rated movies by rating sum, with the span of their ratings.
SELECT movie_id, row_number() OVER (ORDER BY sum(rating) DESC NULLS LAST, movie_id) AS place,
       sum(rating) AS votes, min(ts) AS first_ts, max(ts) AS last_ts,
       (last_ts - first_ts) / 3600 AS span_hours
FROM ratings JOIN movies USING (movie_id)
GROUP BY movie_id
