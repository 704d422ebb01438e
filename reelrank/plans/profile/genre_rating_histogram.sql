-- Each genre's facts at, and at or below, each half-star level.
WITH facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id)
)
SELECT genre, stars AS rating, count(*) FILTER (given = stars) AS rating_count,
       100 * rating_count / count(*) AS share_pct,
       100 * count(*) FILTER (given <= stars) / count(*) AS at_most_pct
FROM (SELECT genre, rating AS given, unnest(range(1, 11)) / 2 AS stars FROM facts)
WHERE given IS NOT NULL
GROUP BY genre, stars
