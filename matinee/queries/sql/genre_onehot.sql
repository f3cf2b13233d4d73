-- uses: clean_movies AS movies, movie_indicators
SELECT * FROM movie_indicators
