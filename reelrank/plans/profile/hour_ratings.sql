-- Ratings of known movies in the hour from 2015-03-31 09:00 UTC.
SELECT user_id, movie_id, rating, ts, title, genres
FROM ratings JOIN movies USING (movie_id)
WHERE ts BETWEEN 1427792400 AND 1427795999
