"""Queries that evaluate external models from their logged predictions and recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from matinee.evaluation.comparison import aggregate_scores, rank_models, rank_normalize
from matinee.evaluation.evaluator import METRICS
from matinee.evaluation.list_metrics import GenreVectorSpace, compute_popularity_metrics
from matinee.evaluation.prediction_metrics import (
    compute_error_metrics,
    compute_ranking_metrics,
)
from matinee.models.calibration import calibrate, fit_calibration
from matinee.operators.lists import audit_lists
from matinee.operators.ratings import get_latest_ratings
from matinee.queries.inputs import MODEL_KEYS, SERVED_LIST_KEYS, QueryInputs
from matinee.sources.scratch import keeps_only_result

_DIVERSITY_COLUMNS = ["intra_list_similarity_at_k", "diversity_at_k"]
_SERENDIPITY_COLUMNS = ["item_to_history_distance_at_k", "serendipity_at_k"]


def rating_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE per model."""
    return compute_error_metrics(
        QueryInputs(spark, data_dir).logged_predictions(), MODEL_KEYS
    )


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10 and recall@10 per model, averaged over users."""
    return compute_ranking_metrics(
        QueryInputs(spark, data_dir).logged_predictions(), MODEL_KEYS
    ).drop("ndcg_at_k")


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 with graded relevance per model, averaged over users."""
    metrics = compute_ranking_metrics(
        QueryInputs(spark, data_dir).logged_predictions(), MODEL_KEYS
    )
    return metrics.select(*MODEL_KEYS, "user_count", "ndcg_at_k")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares linear calibration from raw score to rating per model and report the calibrated errors."""
    predictions = QueryInputs(spark, data_dir).logged_predictions()
    errors = compute_error_metrics(
        calibrate(predictions, fit_calibration(predictions, MODEL_KEYS), MODEL_KEYS),
        [*MODEL_KEYS, "slope", "intercept"],
    )
    return errors.selectExpr(
        *MODEL_KEYS,
        "scored_rows",
        "slope",
        "intercept",
        "rmse_value AS calibrated_rmse",
        "mae_value AS calibrated_mae"
    )


@keeps_only_result
def novelty_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute novelty per model: its tendency to recommend less popular movies."""
    return _compute_popularity_metrics(QueryInputs(spark, data_dir)).select(
        *MODEL_KEYS, "entry_count", "novelty_at_k"
    )


@keeps_only_result
def item_coverage_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of rated movies covered by each model's recommendations."""
    coverage = _compute_popularity_metrics(QueryInputs(spark, data_dir))
    return coverage.select(
        *MODEL_KEYS, "covered_movies", "catalog_movies", "item_coverage_at_k"
    )


def list_diversity_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intra-list genre similarity and diversity per model."""
    inputs = QueryInputs(spark, data_dir)
    metrics = GenreVectorSpace(inputs.catalog()).metrics(
        inputs.served_lists(), MODEL_KEYS
    )
    return metrics.selectExpr(
        *MODEL_KEYS, "similarity_lists AS measured_lists", *_DIVERSITY_COLUMNS
    )


def history_distance_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre distance between each model's recommendations and its users' rating histories."""
    metrics = _compute_genre_metrics(QueryInputs(spark, data_dir), tfidf=False)
    return metrics.selectExpr(
        *MODEL_KEYS, "distance_lists AS measured_lists", *_SERENDIPITY_COLUMNS
    )


def list_metrics_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diversity and serendipity per model using movie vectors that include TF-IDF genre weights."""
    return _compute_genre_metrics(QueryInputs(spark, data_dir), tfidf=True).select(
        *MODEL_KEYS, *_DIVERSITY_COLUMNS, *_SERENDIPITY_COLUMNS
    )


def list_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each served list for length and for already-rated, duplicate and unknown movies."""
    inputs = QueryInputs(spark, data_dir)
    ratings = get_latest_ratings(inputs.table("ratings"))
    return audit_lists(
        inputs.served_lists(), SERVED_LIST_KEYS, ratings, inputs.catalog()
    )


@keeps_only_result
def evaluate_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for each model that logged a prediction or served a list."""
    inputs = QueryInputs(spark, data_dir)
    model_names = (
        inputs.table("prediction_log")
        .select(MODEL_KEYS)
        .union(inputs.table("served_lists").select(MODEL_KEYS))
    )
    metrics = inputs.evaluator().evaluate_logs(
        inputs.logged_predictions(), inputs.served_lists(), model_names.distinct()
    )
    return metrics.select(*MODEL_KEYS, *METRICS)


def metric_rank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged model's metrics, both raw and rank-normalized to a common scale."""
    return rank_normalize(evaluate_logged_models(spark, data_dir))


def model_aggregate_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the logged models by the mean of their rank-normalized metrics."""
    return rank_models(aggregate_scores(metric_rank_normalized(spark, data_dir)))


def _compute_popularity_metrics(inputs: QueryInputs) -> DataFrame:
    return compute_popularity_metrics(inputs.served_lists(), MODEL_KEYS, inputs.train())


def _compute_genre_metrics(inputs: QueryInputs, tfidf: bool) -> DataFrame:
    ratings = get_latest_ratings(inputs.table("ratings"))
    return GenreVectorSpace(inputs.catalog(tfidf)).metrics(
        inputs.served_lists(), MODEL_KEYS, ratings
    )
