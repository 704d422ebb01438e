-- The catalogue with each movie's latest edit applied.
WITH deciding AS (
    SELECT * FROM movie_edits
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY edited_ts DESC, edit_id DESC) = 1
)
SELECT movie_id, title, genres FROM deciding WHERE NOT removed
UNION ALL
SELECT movie_id, title, genres FROM movies ANTI JOIN deciding USING (movie_id)
