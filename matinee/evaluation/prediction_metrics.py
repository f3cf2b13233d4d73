"""Metrics for predictions with columns ``user_id, movie_id, true_rating, predicted_rating, predicted_score``.

Metrics are grouped by ``keys``, so many models can be evaluated in a single job.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import (
    VALID_RATING_SCALE,
    is_finite,
    safe_divide,
    stable_mean,
)
from matinee.operators.lists import DEFAULT_LIST_SIZE
from matinee.operators.ordering import top_per_group
from matinee.operators.ratings import USER_MOVIE_KEYS
from matinee.validation import require_at_least, require_columns

ERROR_METRICS = ("rmse_value", "mae_value")
RANKING_METRICS = ("precision_at_k", "recall_at_k", "ndcg_at_k")
PREDICTION_METRICS = ERROR_METRICS + RANKING_METRICS


@dataclass(frozen=True)
class MetricSettings:
    """The list length K and the minimum true rating for a movie to count as relevant."""

    list_size: int = DEFAULT_LIST_SIZE
    relevance_threshold: float = 4.0

    def __post_init__(self) -> None:
        require_at_least(1, list_size=self.list_size)


def filter_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Keep rows whose true rating is within the rating scale and whose predicted rating and score are finite."""
    require_columns(
        prediction_log.columns,
        ["true_rating", "predicted_rating", "predicted_score"],
        "the prediction log",
    )
    is_finite_prediction = is_finite(F.col("predicted_rating")) & is_finite(
        F.col("predicted_score")
    )
    return prediction_log.filter(
        VALID_RATING_SCALE.contains(F.col("true_rating")) & is_finite_prediction
    )


def rmse(prediction: Column) -> Column:
    """Return an aggregate expression for the root mean squared error of ``prediction`` against the true rating."""
    error = prediction - F.col("true_rating")
    return F.sqrt(stable_mean(error * error))


def compute_error_metrics(
    predictions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``scored_rows, rmse_value, mae_value`` and any ``extra_aggs`` over each key's rows; supports streaming."""
    prediction = F.col("predicted_rating")
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("scored_rows"),
        rmse(prediction).alias("rmse_value"),
        stable_mean(F.abs(prediction - F.col("true_rating"))).alias("mae_value"),
        *extra_aggs,
    )


def compute_ranking_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    settings: MetricSettings = MetricSettings(),
    ideal_dcg: DataFrame | None = None,
) -> DataFrame:
    """Compute ``user_count`` and precision@K, recall@K and NDCG@K, averaged over users.

    Precision divides by K even for users with fewer rows; users without relevant rows score 0. If all keys
    predict the same pairs, pass the per-user result of :func:`compute_ideal_dcg` to avoid recomputing it per key.

    Each user's rows are only counted or limited to the top K. Both happen map-side, before the shuffle, so
    users with very many rows do not cause skewed tasks.
    """
    require_columns(
        predictions.columns,
        [*USER_MOVIE_KEYS, "true_rating", "predicted_score"],
        "the predictions",
    )
    k = settings.list_size
    user_keys = [*keys, "user_id"]
    order = [F.desc("predicted_score"), "movie_id", F.desc("true_rating")]
    top_k = top_per_group(predictions, user_keys, order, k, "place")
    user_stats = top_k.groupBy(user_keys).agg(
        F.count_if(_is_relevant(settings)).alias("hits"), _dcg(settings).alias("gain")
    )
    ideal_dcg, join_keys = (
        (compute_ideal_dcg(predictions, user_keys, settings), user_keys)
        if ideal_dcg is None
        else (ideal_dcg, "user_id")
    )
    return (
        user_stats.join(ideal_dcg, join_keys, "left")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("user_count"),
            (F.avg("hits") / k).alias("precision_at_k"),
            stable_mean(safe_divide(F.col("hits"), F.col("count"))).alias(
                "recall_at_k"
            ),
            stable_mean(
                F.least(safe_divide(F.col("gain"), F.col("ideal")), F.lit(1.0))
            ).alias("ndcg_at_k"),
        )
    )


def compute_ideal_dcg(
    ground_truth: DataFrame, group_keys: Sequence[str], settings: MetricSettings
) -> DataFrame:
    """Return the ``ideal`` DCG and the ``count`` of relevant rows for each group with a positive-gain ``true_rating``."""
    positive_gain = ground_truth.filter(_relevance_grade(settings) > 0)
    top_k = top_per_group(
        positive_gain, group_keys, [F.desc("true_rating")], settings.list_size, "place"
    )
    relevant_counts = (
        ground_truth.filter(_is_relevant(settings)).groupBy(*group_keys).count()
    )
    return (
        top_k.groupBy(*group_keys)
        .agg(_dcg(settings).alias("ideal"))
        .join(relevant_counts, list(group_keys), "left")
    )


def _is_relevant(settings: MetricSettings) -> Column:
    return F.col("true_rating") >= settings.relevance_threshold


def _relevance_grade(settings: MetricSettings) -> Column:
    return F.col("true_rating") - settings.relevance_threshold + 1


def _dcg(settings: MetricSettings) -> Column:
    return F.sum(
        (F.pow(2.0, F.greatest(_relevance_grade(settings), F.lit(0.0))) - 1)
        / F.log2(F.col("place") + 1)
    )
