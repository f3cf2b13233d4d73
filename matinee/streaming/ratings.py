"""Streaming jobs that maintain the latest ratings and the movie and user aggregates derived from them.

A new rating may replace an earlier one. Spark's state store identifies which (user, movie) pairs a batch
changes and their previous ratings, so the aggregates are updated incrementally instead of being recomputed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.models.popularity import BlendSettings, Prior
from matinee.models.router import RoutingSettings
from matinee.operators.cleaning import clean_ratings
from matinee.operators.ratings import USER_MOVIE_KEYS, is_valid_rating
from matinee.sources.tables import SCHEMAS
from matinee.sources.versions import KeyedTable
from matinee.streaming.base import StreamJob


class CleanRatingStream(StreamJob):
    """Cleans raw ratings as they arrive and keeps the latest valid one per user and movie.

    The batch cleaning rules run unchanged as a streaming aggregation, so a micro-batch updates only its own keys.
    """

    source_table = "ratings_raw"
    output_mode = "update"

    def __init__(self, spark: SparkSession, state_dir: str, movies: DataFrame) -> None:
        super().__init__(spark, state_dir)
        self._movies = movies
        self._ratings = KeyedTable(
            spark, f"{state_dir}/ratings", SCHEMAS["ratings"], USER_MOVIE_KEYS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_ratings(stream, self._movies)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._ratings.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._ratings.read()


class _RatingChangeStream(StreamJob):
    """Base class for jobs that consume changes to the latest ratings, each with its ``previous_rating`` if any.

    The state for a (user, movie) pair holds its distinct submissions and their batch timestamps. A micro-batch
    updates only the state of its own keys, and Spark reuses the original timestamp when it replays a batch.
    """

    source_table = "ratings"
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        previous_submissions = F.filter(
            "submissions",
            lambda submission: submission["batch_time"] != F.current_timestamp(),
        )
        return (
            stream.filter(is_valid_rating())
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(USER_MOVIE_KEYS)
            .agg(
                F.collect_set(F.struct("rated_at", "rating", "batch_time")).alias(
                    "submissions"
                )
            )
            .select(
                *USER_MOVIE_KEYS,
                F.array_max("submissions").alias("newest"),
                F.array_max(previous_submissions).alias("previous"),
            )
            .filter(
                "previous IS NULL OR newest.rated_at != previous.rated_at OR newest.rating != previous.rating"
            )
            .select(
                *USER_MOVIE_KEYS,
                "newest.rating",
                "newest.rated_at",
                F.col("previous.rating").alias("previous_rating"),
            )
        )


class MovieScoreStream(_RatingChangeStream):
    """Maintains each movie's rating count, mean and Bayesian score; every batch updates the shared prior."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        settings: BlendSettings = BlendSettings(),
    ) -> None:
        super().__init__(spark, state_dir)
        schema = "movie_id bigint, rating_count bigint, rating_sum double, rating_mean double, bayesian_score double"
        self._settings = settings
        self._scores = KeyedTable(
            spark, f"{state_dir}/movie_scores", schema, ["movie_id"]
        )

    def condense(self, batch: DataFrame) -> DataFrame:
        deltas = F.sum(_rating_count_delta()).alias("rating_count"), F.sum(
            _rating_sum_delta()
        ).alias("rating_sum")
        return batch.groupBy("movie_id").agg(*deltas)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        totals = (
            self._scores.read(before=batch_id)
            .select("movie_id", "rating_count", "rating_sum")
            .union(batch)
            .groupBy("movie_id")
            .agg(
                F.sum("rating_count").alias("rating_count"),
                F.sum("rating_sum").alias("rating_sum"),
            )
        )
        self._scores.replace(Prior.of(totals, self._settings).smooth(totals), batch_id)

    def result(self) -> DataFrame:
        return self._scores.read().drop("rating_sum")


class UserHistoryStream(_RatingChangeStream):
    """Maintains each user's history size, mean rating, latest rating time and routing tier."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        settings: RoutingSettings = RoutingSettings(),
    ) -> None:
        super().__init__(spark, state_dir)
        schema = "user_id bigint, history_size bigint, rating_sum double, last_rated_at bigint"
        self._settings = settings
        self._users = KeyedTable(spark, f"{state_dir}/users", schema, ["user_id"])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        updated_users = (
            self._users.read(
                before=batch_id, matching=batch.select("user_id").distinct()
            )
            .union(
                batch.select(
                    "user_id", _rating_count_delta(), _rating_sum_delta(), "rated_at"
                )
            )
            .groupBy("user_id")
            .agg(
                F.sum("history_size").alias("history_size"),
                F.sum("rating_sum").alias("rating_sum"),
                F.max("last_rated_at").alias("last_rated_at"),
            )
        )
        self._users.upsert(updated_users, batch_id)

    def result(self) -> DataFrame:
        history_size = F.col("history_size")
        tier = (
            F.when(history_size < self._settings.min_history, "cold")
            .when(history_size >= self._settings.heavy_history, "heavy")
            .otherwise("personalized")
        )
        mean_rating = F.col("rating_sum") / history_size
        return self._users.read().select(
            "user_id",
            "history_size",
            mean_rating.alias("user_mean_rating"),
            "last_rated_at",
            tier.alias("tier"),
        )


def _rating_count_delta() -> Column:
    return F.col("previous_rating").isNull().cast("bigint")


def _rating_sum_delta() -> Column:
    return F.col("rating") - F.coalesce("previous_rating", F.lit(0.0))
