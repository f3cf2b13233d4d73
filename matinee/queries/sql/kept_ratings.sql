-- uses: judged_ratings
SELECT user_id, movie_id, rating, rated_at FROM judged_ratings WHERE verdict = 'kept'
