-- Row counts and rating sums of the three stages, of which the last is built anew.
WITH rated AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date
    FROM ratings JOIN movies USING (movie_id)
),
facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id)
)
SELECT 'joined' AS stage, count(*) AS row_count, coalesce(sum(rating), 0) AS rating_sum,
       true AS reused
FROM rated
UNION ALL SELECT 'dated', count(*), coalesce(sum(rating), 0), true FROM rated
UNION ALL SELECT 'by_genre', count(*), coalesce(sum(rating), 0), false FROM facts
