-- uses: current_holdout, current_ratings
SELECT * FROM current_holdout SEMI JOIN current_ratings USING (user_id)
