-- uses: current_ratings
SELECT user_id, count(*) AS history_size, avg(rating) AS user_mean_rating, max(rated_at) AS last_rated_at,
    CASE WHEN count(*) < 2 THEN 'cold' WHEN count(*) >= 20 THEN 'heavy' ELSE 'personalized' END AS tier
FROM current_ratings
GROUP BY user_id
