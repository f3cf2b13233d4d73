-- uses: strategy_lists AS served_movies, list_metrics
SELECT model_name AS strategy, (SELECT count(*) FROM requests) AS list_users, * EXCLUDE (model_name) FROM list_metrics
