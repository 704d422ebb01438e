-- Every rating's wall-clock time and date in two zones.
WITH clocks AS (
    SELECT *, timezone(zone_name, to_timestamp(ts)) AS clock
    FROM (SELECT *, unnest(['Asia/Shanghai', 'America/New_York']) AS zone_name FROM ratings)
)
SELECT user_id, movie_id, ts, zone_name, strftime(clock, '%Y-%m-%d %H:%M:%S') AS local_time,
       clock::DATE AS local_date, strftime(clock, '%Y%m%d') AS day_key, dayname(clock) AS weekday
FROM clocks
