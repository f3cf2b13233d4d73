"""Linear least-squares calibration of raw model scores to the rating scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import EPSILON, PREDICTED_RATING_SCALE, RatingScale
from matinee.sources.scratch import materialize


def linear_fit_columns(
    mean_score: Column, mean_rating: Column, variance: Column, covariance: Column
) -> list[Column]:
    """Return ``slope, intercept`` from population moments, falling back to the mean rating for constant scores."""
    slope = F.when(variance > EPSILON, covariance / variance).otherwise(0.0)
    return [slope.alias("slope"), (mean_rating - slope * mean_score).alias("intercept")]


def fit_calibration(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Regress ``true_rating`` on ``predicted_score`` per key and materialize the ``slope, intercept``."""
    score = F.col("predicted_score")
    rating = F.col("true_rating")
    fit_columns = linear_fit_columns(
        F.avg(score), F.avg(rating), F.var_pop(score), F.covar_pop(score, rating)
    )
    return materialize(predictions.groupBy(*keys).agg(*fit_columns), "calibration")


def calibrate(
    predictions: DataFrame,
    coefficients: DataFrame,
    keys: Sequence[str],
    scale: RatingScale = PREDICTED_RATING_SCALE,
) -> DataFrame:
    """Join the coefficients and set ``predicted_rating`` to the calibrated ``predicted_score``, clipped to scale."""
    rating = scale.clip(F.col("slope") * F.col("predicted_score") + F.col("intercept"))
    return predictions.join(coefficients, list(keys)).withColumn(
        "predicted_rating", rating
    )
