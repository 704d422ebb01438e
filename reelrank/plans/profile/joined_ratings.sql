-- Ratings of known movies with their title and genres.
SELECT user_id, movie_id, rating, ts, title, genres FROM ratings JOIN movies USING (movie_id)
