-- One row per movie and piece of its genre list.
SELECT movie_id, (generate_subscripts(pieces, 1) - 1)::INT AS genre_index, unnest(pieces) AS genre,
       title
FROM (SELECT *, string_split(genres, '|') AS pieces FROM movies)
