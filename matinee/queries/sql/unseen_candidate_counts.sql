-- uses: current_ratings
SELECT user_id, count(*) AS seen_movies,
    (SELECT count(DISTINCT movie_id) FROM current_ratings) - count(*) AS unseen_movies
FROM current_ratings
GROUP BY user_id
