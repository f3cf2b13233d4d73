-- uses: user_histories
SELECT DISTINCT request_id, user_id, coalesce(user_histories.history_size, 0) AS history_size,
    CASE
        WHEN user_id IS NULL THEN 'rejected'
        WHEN top_n < 1 THEN 'empty'
        WHEN tier <> 'cold' THEN 'personalized_model'
        ELSE 'cold_start_fallback'
    END AS route,
    route = 'personalized_model' AND tier = 'heavy' AS may_inject
FROM list_requests LEFT JOIN user_histories USING (user_id)
