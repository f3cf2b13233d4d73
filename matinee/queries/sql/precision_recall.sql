-- uses: user_rankings
SELECT model_name, count(*) AS user_count,
    avg(hits / 10) AS precision_at_k, avg(hits / greatest(relevant, 1)) AS recall_at_k
FROM user_rankings
GROUP BY ALL
