"""Recommendation models, the cold-start ranker, and the router that chooses between them."""
