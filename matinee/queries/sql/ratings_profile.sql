-- uses: current_ratings, current_holdout
SELECT 'ratings' AS table_name, count(*) AS row_count,
    count(DISTINCT user_id) AS user_count, count(DISTINCT movie_id) AS movie_count,
    count(DISTINCT user_id || ':' || movie_id) AS pair_count,
    (SELECT count(*) FROM current_ratings) AS current_rows, (SELECT avg(rating) FROM current_ratings) AS mean_rating
FROM ratings
UNION ALL
SELECT 'holdout_ratings', count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
    count(DISTINCT user_id || ':' || movie_id),
    (SELECT count(*) FROM current_holdout), (SELECT avg(rating) FROM current_holdout)
FROM holdout_ratings
