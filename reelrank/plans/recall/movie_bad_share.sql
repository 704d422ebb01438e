-- Every rated movie's share of ratings of one star or less.
SELECT movie_id, count(rating) AS rating_count, count(*) FILTER (rating <= 1) AS bad_count,
       100 * bad_count / nullif(rating_count, 0) AS bad_pct,
       rating_count > 0 AND 20 * bad_count <= rating_count AS passes
FROM ratings JOIN movies USING (movie_id)
GROUP BY movie_id
