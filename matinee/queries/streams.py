"""Queries that backfill each streaming job from a stored table and return its result."""

from pyspark.sql import DataFrame, SparkSession

from matinee.queries.inputs import QueryInputs
from matinee.streaming.accuracy import DailyAccuracyStream
from matinee.streaming.base import StreamJob
from matinee.streaming.ratings import (
    CleanRatingStream,
    MovieScoreStream,
    UserHistoryStream,
)
from matinee.streaming.requests import FallbackRecommendationStream


def stream_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating per user and movie from the raw ratings stream."""
    inputs = QueryInputs(spark, data_dir)
    return _backfill(
        inputs, CleanRatingStream(spark, inputs.output_dir(), inputs.delivered_movies())
    )


def stream_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's popularity and Bayesian score from a stream of new and updated ratings."""
    inputs = QueryInputs(spark, data_dir)
    return _backfill(inputs, MovieScoreStream(spark, inputs.output_dir()))


def stream_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's history size, mean rating and routing tier from the ratings stream."""
    inputs = QueryInputs(spark, data_dir)
    return _backfill(inputs, UserHistoryStream(spark, inputs.output_dir()))


def stream_fallback_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a blended fallback list for each streamed request from a new or low-activity user."""
    inputs = QueryInputs(spark, data_dir)
    return _backfill(
        inputs,
        FallbackRecommendationStream(spark, inputs.output_dir(), inputs.ranker()),
    )


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily RMSE and MAE per model from the stream of scored predictions."""
    inputs = QueryInputs(spark, data_dir)
    return _backfill(inputs, DailyAccuracyStream(spark, inputs.output_dir()))


def _backfill(inputs: QueryInputs, job: StreamJob) -> DataFrame:
    return job.catch_up(inputs.as_stream(job.source_table))
