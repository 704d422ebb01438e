-- Dates with five or more bad ratings, four standard deviations above the movie's usual share.
WITH daily AS (
    SELECT movie_id, make_timestamp(ts * 1000000)::DATE AS rating_date,
           count(rating) AS rating_count, count(*) FILTER (rating <= 1) AS bad_count
    FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT DISTINCT * FROM rating_feed)
    JOIN movies USING (movie_id) WHERE ts IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, (sum(bad_count) OVER to_date - bad_count + 0.5::DOUBLE)
        / (sum(rating_count) OVER to_date - rating_count + 10) AS usual_share
    FROM daily WINDOW to_date AS (PARTITION BY movie_id ORDER BY rating_date)
)
SELECT movie_id, rating_date, rating_count, bad_count, rating_count * usual_share AS expected_bad,
       (bad_count - expected_bad) / sqrt(expected_bad * (1 - usual_share)) AS surprise
FROM compared WHERE bad_count >= 5 AND surprise >= 4
