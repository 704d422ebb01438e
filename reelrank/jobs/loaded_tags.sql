-- The faultless lines of the raw tag files as typed rows.
WITH tag_fields AS (
    SELECT *,
           file_id IN (
               SELECT file_id FROM tag_lines
               WHERE line_no = 1 AND line_text = 'userId,movieId,tag,timestamp'
           ) AS headed,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){4}') AS shaped,
           [
               nullif(replace(if(field[1] = '"', field[2:-2], field), '""', '"'), '')
               FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
           ] AS f
    FROM tag_lines
)
SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3] AS tag, f[4]::BIGINT AS ts
FROM tag_fields
WHERE headed AND shaped AND f[1] SIMILAR TO '[0-9]{1,18}' AND f[2] SIMILAR TO '[0-9]{1,18}'
    AND coalesce(f[4], '') SIMILAR TO '[0-9]{0,10}'
