-- uses: clean_movies
SELECT movie_id,
    coalesce(movies.title, delivered.title) AS title,
    coalesce(movies.genres, delivered.genres) AS genres,
    CASE WHEN movies.title IS NULL THEN 'inserted' ELSE 'kept' END AS action,
    coalesce(movies.title <> delivered.title OR movies.genres <> delivered.genres, false) AS conflict
FROM movies FULL JOIN clean_movies AS delivered USING (movie_id)
