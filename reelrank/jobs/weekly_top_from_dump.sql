-- The weekly top 500 of the faultless lines of the raw files.
WITH rating_fields AS (
    SELECT *,
           file_id IN (
               SELECT file_id FROM rating_lines
               WHERE line_no = 1 AND line_text = 'userId,movieId,rating,timestamp'
           ) AS headed,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){4}') AS shaped,
           [
               nullif(replace(if(field[1] = '"', field[2:-2], field), '""', '"'), '')
               FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
           ] AS f
    FROM rating_lines
),
judged AS (
    SELECT *,
           CASE WHEN NOT headed THEN 'header'
                WHEN coalesce(line_text, '') = '' THEN 'empty'
                WHEN NOT shaped THEN 'shape'
                WHEN (f[1] SIMILAR TO '[0-9]{1,18}' AND f[2] SIMILAR TO '[0-9]{1,18}') IS NOT TRUE
                    THEN 'id'
                WHEN f[3] NOT SIMILAR TO '[0-9]+(\.[0-9]+)?'
                    OR try_cast(f[3] AS DOUBLE) * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
                    THEN 'rating'
                WHEN f[4] NOT SIMILAR TO '[0-9]{1,10}' THEN 'time' END AS reason
    FROM rating_fields WHERE NOT (headed AND line_no = 1)
),
loaded_ratings AS (
    SELECT file_id, f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::DOUBLE AS rating,
           f[4]::BIGINT AS ts
    FROM judged WHERE reason IS NULL
),
movie_fields AS (
    SELECT *,
           file_id IN (
               SELECT file_id FROM movie_lines
               WHERE line_no = 1 AND line_text = 'movieId,title,genres'
           ) AS headed,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){3}') AS shaped,
           [
               nullif(replace(if(field[1] = '"', field[2:-2], field), '""', '"'), '')
               FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
           ] AS f
    FROM movie_lines
),
loaded_movies AS (
    SELECT f[1]::BIGINT AS movie_id, f[2] AS title, f[3] AS genres
    FROM movie_fields WHERE headed AND shaped AND f[1] SIMILAR TO '[0-9]{1,18}'
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_id DESC, line_no DESC) = 1
),
facts AS (
    SELECT *, make_timestamp(ts * 1000000)::DATE AS rating_date,
           unnest(string_split(genres, '|')) AS genre
    FROM loaded_ratings JOIN loaded_movies USING (movie_id)
),
days AS (
    SELECT rating_date, row_number() OVER (ORDER BY rating_date DESC) AS recency
    FROM facts WHERE rating_date IS NOT NULL GROUP BY rating_date
),
weekly AS (
    SELECT movie_id,
           row_number() OVER (ORDER BY sum(rating) DESC NULLS LAST, movie_id)::INT AS place,
           sum(rating) AS week_rating
    FROM facts JOIN days USING (rating_date)
    WHERE recency <= 7 GROUP BY movie_id QUALIFY place <= 500
)
SELECT * FROM weekly
