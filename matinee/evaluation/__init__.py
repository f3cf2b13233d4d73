"""Offline evaluation metrics, model comparison, hyperparameter tuning and feature ablation."""
