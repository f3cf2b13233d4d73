-- A request for one more movie from every served list of a heavy user.
-- uses: served_movies, user_histories, favourite_genres
SELECT row_number() OVER () AS request_id, model_name, user_id, 1 AS top_n,
    coalesce(favourites, []) AS preferences, movie_ids AS offered
FROM served_movies
JOIN user_histories USING (user_id)
LEFT JOIN (SELECT user_id, list(DISTINCT lower(genre)) AS favourites FROM favourite_genres GROUP BY ALL) USING (user_id)
WHERE tier = 'heavy'
