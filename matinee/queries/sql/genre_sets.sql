-- uses: clean_movies AS movies, movie_genres
SELECT * FROM movie_genres
