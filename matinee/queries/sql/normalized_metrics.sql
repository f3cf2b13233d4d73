-- uses: logged_model_metrics
SELECT model_name, metric_name, metric_value,
    (avg(place) OVER (PARTITION BY metric_name, merit) - 0.5) / count(*) OVER (PARTITION BY metric_name)
        AS normalized_value
FROM (
    SELECT *, round(metric_value, 9) * CASE WHEN metric_name IN ('rmse_value', 'mae_value') THEN -1 ELSE 1 END AS merit,
        row_number() OVER (PARTITION BY metric_name ORDER BY merit) AS place
    FROM logged_model_metrics UNPIVOT (metric_value FOR metric_name IN (COLUMNS(* EXCLUDE (model_name))))
)
