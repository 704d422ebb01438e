-- Each genre's share of a month's facts, beside its share of the month before.
WITH facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM ratings JOIN movies USING (movie_id)
),
shares AS (
    SELECT month_start, genre, count(*) AS rating_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share_pct
    FROM (SELECT *, date_trunc('month', rating_date)::DATE AS month_start FROM facts)
    WHERE ts IS NOT NULL GROUP BY month_start, genre
)
SELECT shares.*, previous.share_pct AS previous_share_pct
FROM shares
LEFT JOIN shares AS previous
    ON previous.genre = shares.genre
    AND previous.month_start + INTERVAL 1 MONTH = shares.month_start
