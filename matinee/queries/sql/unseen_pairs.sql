-- Every user with every rated movie that the user has not rated.
-- uses: current_ratings
FROM (SELECT DISTINCT user_id FROM current_ratings), (SELECT DISTINCT movie_id FROM current_ratings)
EXCEPT
SELECT user_id, movie_id FROM current_ratings
