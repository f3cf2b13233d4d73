-- uses: user_rankings
SELECT model_name, count(*) AS user_count, avg(coalesce(achieved / nullif(ideal, 0), 0)) AS ndcg_at_k
FROM user_rankings
GROUP BY ALL
