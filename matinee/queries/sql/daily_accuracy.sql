-- uses: usable_predictions
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS scored_date,
    count(*) AS scored_rows, sqrt(avg(error * error)) AS rmse_value, avg(abs(error)) AS mae_value
FROM usable_predictions
GROUP BY ALL
