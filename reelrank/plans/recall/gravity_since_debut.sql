-- The 100 largest vote counts damped by the hours since each movie's first rating.
WITH rated AS (
    SELECT * FROM ratings JOIN movies USING (movie_id) WHERE rating IS NOT NULL AND ts IS NOT NULL
),
scored AS (
    SELECT movie_id, count(*) AS votes, (max(max(ts)) OVER () - min(ts)) / 3600 AS age_hours,
           (votes - 1) / pow(age_hours + 2, 1.8) AS hot_score
    FROM rated GROUP BY movie_id
)
SELECT movie_id, row_number() OVER (ORDER BY hot_score DESC, movie_id)::INT AS place,
       votes, age_hours, hot_score
FROM scored QUALIFY place <= 100
