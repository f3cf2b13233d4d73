-- uses: genre_vectors_with_tfidf AS genre_vectors, list_diversity, history_distance
SELECT model_name, intra_list_similarity_at_k, diversity_at_k, item_to_history_distance_at_k, serendipity_at_k
FROM list_diversity JOIN history_distance USING (model_name)
