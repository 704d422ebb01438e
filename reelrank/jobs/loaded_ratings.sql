-- The faultless lines of the raw rating files as typed rows.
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
)
SELECT * FROM loaded_ratings
