-- uses: usable_predictions
WITH lines AS (
    SELECT model_name,
        CASE WHEN var_pop(predicted_score) > 1e-12 THEN regr_slope(true_rating, predicted_score) ELSE 0 END AS slope,
        avg(true_rating) - slope * avg(predicted_score) AS intercept
    FROM usable_predictions
    GROUP BY model_name
)
SELECT model_name, count(*) AS scored_rows, slope, intercept,
    sqrt(avg(miss * miss)) AS calibrated_rmse, avg(abs(miss)) AS calibrated_mae
FROM (
    SELECT *, least(greatest(slope * predicted_score + intercept, 0.5), 5) - true_rating AS miss
    FROM usable_predictions JOIN lines USING (model_name)
)
GROUP BY ALL
