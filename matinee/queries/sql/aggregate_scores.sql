-- uses: normalized_metrics
SELECT model_name, avg(normalized_value) AS aggregate_score,
    row_number() OVER (ORDER BY round(avg(normalized_value), 9) DESC, model_name)::INTEGER AS model_rank
FROM normalized_metrics
GROUP BY model_name
