-- uses: rating_accuracy, precision_recall, ndcg, list_metrics
WITH measured AS (
    SELECT model_name, rmse_value, mae_value, precision_at_k, recall_at_k, ndcg_at_k,
        list_metrics.* EXCLUDE (model_name) REPLACE (coalesce(diversity_at_k, 1) AS diversity_at_k)
    FROM rating_accuracy
    JOIN precision_recall USING (model_name)
    JOIN ndcg USING (model_name)
    LEFT JOIN list_metrics USING (model_name)
)
SELECT model_name, coalesce(COLUMNS('.*(_value|_at_k)'), 0)
FROM (SELECT model_name FROM prediction_log UNION SELECT model_name FROM served_lists)
LEFT JOIN measured USING (model_name)
