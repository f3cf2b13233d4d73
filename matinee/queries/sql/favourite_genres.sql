-- uses: current_ratings, movie_genres
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INTEGER AS genre_rank,
    genre, count(*) AS movie_count
FROM current_ratings JOIN movie_genres USING (movie_id)
GROUP BY user_id, genre
QUALIFY genre_rank <= 3
