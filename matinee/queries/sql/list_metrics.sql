-- uses: novelty, item_coverage, list_diversity, history_distance
SELECT model_name, novelty_at_k, diversity_at_k, item_coverage_at_k,
    intra_list_similarity_at_k, item_to_history_distance_at_k, serendipity_at_k
FROM novelty
JOIN item_coverage USING (model_name)
JOIN list_diversity USING (model_name)
JOIN history_distance USING (model_name)
