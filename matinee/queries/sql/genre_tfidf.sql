-- uses: clean_movies AS movies, movie_tfidf
SELECT * FROM movie_tfidf
