"""Validated, deduplicated ratings: the input to every split, model and metric."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.numeric import VALID_RATING_SCALE, stable_sum
from matinee.sources.scratch import materialize, job_cached_property
from matinee.validation import require_columns

USER_MOVIE_KEYS = ["user_id", "movie_id"]
RATING_COLUMNS = [*USER_MOVIE_KEYS, "rating", "rated_at"]

# 2**14 registers give the HyperLogLog sketches a standard error of 0.8%.
_SKETCH_BITS = 14


def latest_rating_agg() -> Column:
    """Return an aggregate that selects a user-movie pair's latest rating, breaking ties by highest rating."""
    return F.max(F.struct("rated_at", "rating"))


def is_valid_rating() -> Column:
    """Return a predicate for rows with non-null ids and timestamp and a rating within the valid range."""
    has_required_fields = (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rated_at").isNotNull()
    )
    return has_required_fields & VALID_RATING_SCALE.contains(F.col("rating"))


def get_latest_ratings(log: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, with the number of valid rows that it supersedes."""
    require_columns(log.columns, RATING_COLUMNS, "the rating log")
    return (
        log.filter(is_valid_rating())
        .groupBy(USER_MOVIE_KEYS)
        .agg(
            latest_rating_agg().alias("newest"),
            (F.count("*") - 1).alias("superseded_rows"),
        )
        .select(*USER_MOVIE_KEYS, "newest.rating", "newest.rated_at", "superseded_rows")
    )


@dataclass(frozen=True)
class RatingSet:
    """One rating per user and movie, materialized once with summary statistics for downstream reuse.

    Attributes:
        rows: ``user_id, movie_id, rating``.
        movies: ``movie_id, rating_count, rating_sum`` of every rated movie.
        size: The number of ratings.
        movie_count: The number of rated movies.
        largest_count: The number of ratings of the most rated movie.
        mean: The mean rating, or 0 if there are no ratings.
    """

    rows: DataFrame
    movies: DataFrame
    size: int
    movie_count: int
    largest_count: int
    mean: float

    @classmethod
    def of(cls, ratings: DataFrame) -> "RatingSet":
        """Materialize ratings that are already valid and unique per user and movie."""
        require_columns(
            ratings.columns, [*USER_MOVIE_KEYS, "rating"], "the rating table"
        )
        rows = ratings.selectExpr(
            "bigint(user_id)", "bigint(movie_id)", "double(rating)"
        )
        rows = materialize(rows, "ratings")
        movie_stats = materialize(movie_totals(rows), "movie-totals")
        size, movie_count, largest_count, rating_sum = movie_stats.agg(
            F.sum("rating_count"),
            F.count("*"),
            F.max("rating_count"),
            stable_sum(F.col("rating_sum")),
        ).first()
        return cls(
            rows,
            movie_stats,
            size or 0,
            movie_count,
            largest_count or 0,
            rating_sum / size if size else 0.0,
        )

    @classmethod
    def from_log(cls, log: DataFrame) -> "RatingSet":
        """Materialize the latest valid ratings from a rating log."""
        return cls.of(get_latest_ratings(log))

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the ratings belong to."""
        return self.rows.sparkSession

    @job_cached_property
    def user_estimate(self) -> int:
        """The approximate distinct user count, accurate to a few percent, for sizing workloads."""
        return self.rows.agg(F.approx_count_distinct("user_id")).first()[0]

    def of_users(self, users: DataFrame) -> DataFrame:
        """Return the ratings of the given users."""
        return of_users(self.rows, users)


def of_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Filter to rows whose ``user_id`` is in ``users``, which may contain duplicates."""
    return df.join(users.select("user_id").distinct(), "user_id", "left_semi")


def with_history_size(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``history_size``, the user's number of ratings, to rows with a ``user_id``."""
    history_sizes = ratings.groupBy("user_id").agg(F.count("*").alias("history_size"))
    return users.join(history_sizes, "user_id", "left").fillna({"history_size": 0})


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Return ``movie_id, rating_count, rating_sum`` for every rated movie."""
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("rating_count"),
        stable_sum(F.col("rating")).alias("rating_sum"),
    )


def profile(log: DataFrame) -> DataFrame:
    """Profile a rating log in one row.

    Reports the row count, the distinct user, movie and pair counts, and the count and mean of the
    latest valid ratings.
    """
    pair_stats = log.groupBy(USER_MOVIE_KEYS).agg(
        F.count("*").alias("rows"),
        F.max(F.when(is_valid_rating(), F.struct("rated_at", "rating")))[
            "rating"
        ].alias("rating"),
    )
    return pair_stats.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.count_if(_has_both_ids()).alias("pair_count"),
        F.count("rating").alias("current_rows"),
        F.avg("rating").alias("mean_rating"),
    )


def approximate_profile(log: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users, movies and pairs in one scan that shuffles only HyperLogLog sketches."""

    def estimate_distinct(key: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(key, _SKETCH_BITS))

    return log.agg(
        F.count("*").alias("row_count"),
        estimate_distinct("user_id").alias("user_count"),
        estimate_distinct("movie_id").alias("movie_count"),
        estimate_distinct(F.when(_has_both_ids(), F.xxhash64(*USER_MOVIE_KEYS))).alias(
            "pair_count"
        ),
    )


def _has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
