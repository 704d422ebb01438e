-- Each movie's last faultless line in the raw catalogue files.
WITH movie_fields AS (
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
)
SELECT * FROM loaded_movies
