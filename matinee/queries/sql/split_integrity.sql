-- uses: current_ratings, current_holdout
SELECT
    (SELECT count(*) FROM current_ratings) AS train_rows,
    (SELECT count(*) FROM current_holdout) AS holdout_rows,
    (SELECT count(DISTINCT user_id) FROM current_ratings) AS train_users,
    (SELECT count(DISTINCT user_id) FROM current_holdout) AS holdout_users,
    (SELECT count(DISTINCT user_id) FROM current_holdout ANTI JOIN current_ratings USING (user_id)) AS unknown_users,
    (SELECT count(DISTINCT movie_id) FROM current_holdout ANTI JOIN current_ratings USING (movie_id)) AS unknown_movies,
    (SELECT count(*) FROM current_holdout SEMI JOIN current_ratings USING (user_id)) AS known_user_rows,
    (SELECT count(*) FROM current_holdout JOIN current_ratings USING (user_id, movie_id)) AS shared_pairs,
    NOT EXISTS (FROM current_holdout ANTI JOIN current_ratings USING (user_id))
        AND NOT EXISTS (FROM current_holdout JOIN current_ratings USING (user_id, movie_id)) AS passed
