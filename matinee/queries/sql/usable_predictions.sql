SELECT *, predicted_rating - true_rating AS error
FROM prediction_log
WHERE true_rating BETWEEN 0 AND 5 AND isfinite(predicted_rating) AND isfinite(predicted_score)
