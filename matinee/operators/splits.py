"""Deterministic per-user train/validation splits.

Random values are hashes of the seed and the ids, so they do not depend on row order, partitioning
or task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numeric import deterministic_uniform
from matinee.operators.ratings import USER_MOVIE_KEYS
from matinee.session import get_group_row_limit
from matinee.sources.scratch import materialize
from matinee.validation import require_at_least, require_columns

TRAIN = "train"
VALIDATION = "validation"
VALIDATION_KNOWN = "validation_known"
VALIDATION_COLD = "validation_cold"


@dataclass(frozen=True)
class SplitSettings:
    """Settings for the train/validation split.

    Attributes:
        validation_fraction: The fraction of a user's ratings to hold out, rounded down to whole rows.
        min_ratings: Users with fewer ratings are excluded from both sets.
        max_validation_users: Hold out ratings of at most this many sampled users.
    """

    validation_fraction: float = 0.3
    min_ratings: int = 2
    max_validation_users: int | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.validation_fraction < 1:
            raise ValueError(
                f"validation_fraction must lie in [0, 1), got {self.validation_fraction}"
            )
        require_at_least(
            1,
            min_ratings=self.min_ratings,
            max_validation_users=self.max_validation_users,
        )


@dataclass(frozen=True)
class CohortSettings:
    """Settings for holding out a cold-start cohort of active users and splitting the remaining users."""

    cold_users: int = 60
    min_cold_ratings: int = 10
    split: SplitSettings = SplitSettings(max_validation_users=50)

    def __post_init__(self) -> None:
        require_at_least(
            1, cold_users=self.cold_users, min_cold_ratings=self.min_cold_ratings
        )


def split_ratings(
    ratings: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add a ``split`` column, 'train' or 'validation', to ratings that are unique per user and movie.

    Every validation user keeps at least one train row.
    """
    require_columns(ratings.columns, [*USER_MOVIE_KEYS, "rating"], "the rating table")
    ratings = materialize(ratings, "ratings-to-split")
    users = _with_holdout_quota(_eligible_history_sizes(ratings, settings), settings)
    return _assign_split_labels(
        ratings, users.withColumn("label", F.lit(VALIDATION)), settings.seed
    )


def cold_cohort_split(
    ratings: DataFrame, settings: CohortSettings = CohortSettings()
) -> DataFrame:
    """Split like :func:`split_ratings`, but also hold out all rows of a sampled cohort of active users.

    The cohort's rows are 'validation_cold'; rows held out from other users are 'validation_known'.
    """
    require_columns(ratings.columns, [*USER_MOVIE_KEYS, "rating"], "the rating table")
    ratings = materialize(ratings, "ratings-to-split")
    seed = settings.split.seed
    users = _eligible_history_sizes(ratings, settings.split)
    active_users = users.filter(F.col("size") >= settings.min_cold_ratings)
    cold_users = _sample_users(active_users, settings.cold_users, seed, "cold cohort")
    warm_users = _with_holdout_quota(
        users.join(cold_users, "user_id", "left_anti"), settings.split
    )
    users = warm_users.withColumn("label", F.lit(VALIDATION_KNOWN)).unionByName(
        cold_users.withColumns(
            {"quota": F.col("size"), "label": F.lit(VALIDATION_COLD)}
        )
    )
    return _assign_split_labels(ratings, users, seed)


def audit_split(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return a one-row summary of a split: distinct user-movie pairs, leakage, and ids unseen in training."""
    combined = train.selectExpr(*USER_MOVIE_KEYS, "1 AS train", "0 AS holdout").union(
        holdout.selectExpr(*USER_MOVIE_KEYS, "0", "1")
    )
    pairs = combined.groupBy(USER_MOVIE_KEYS).agg(
        F.max("train").alias("train"), F.max("holdout").alias("holdout")
    )
    counts_by_id = pairs.groupingSets(
        [["user_id"], ["movie_id"]], *USER_MOVIE_KEYS
    ).agg(
        (F.grouping("user_id") == 0).alias("is_user"),
        F.sum("train").alias("train_rows"),
        F.sum("holdout").alias("holdout_rows"),
        F.expr("count_if(train > 0 AND holdout > 0) AS shared"),
    )
    return counts_by_id.selectExpr(
        "coalesce(sum(train_rows) FILTER (WHERE is_user), 0) AS train_rows",
        "coalesce(sum(holdout_rows) FILTER (WHERE is_user), 0) AS holdout_rows",
        "count_if(is_user AND train_rows > 0) AS train_users",
        "count_if(is_user AND holdout_rows > 0) AS holdout_users",
        "count_if(is_user AND train_rows = 0) AS unknown_users",
        "count_if(NOT is_user AND train_rows = 0) AS unknown_movies",
        "coalesce(sum(holdout_rows) FILTER (WHERE is_user AND train_rows > 0), 0) AS known_user_rows",
        "coalesce(sum(shared) FILTER (WHERE is_user), 0) AS shared_pairs",
    ).withColumn("passed", F.expr("unknown_users = 0 AND shared_pairs = 0"))


def _eligible_history_sizes(ratings: DataFrame, settings: SplitSettings) -> DataFrame:
    history_sizes = ratings.groupBy("user_id").agg(F.count("*").alias("size"))
    return history_sizes.filter(F.col("size") >= settings.min_ratings)


def _sample_users(
    users: DataFrame, num_users: int, seed: int, purpose: str
) -> DataFrame:
    return users.orderBy(
        deterministic_uniform(seed, purpose, "user_id"), "user_id"
    ).limit(num_users)


def _with_holdout_quota(users: DataFrame, settings: SplitSettings) -> DataFrame:
    """Add the number of rows to hold out per user."""
    size = F.col("size")
    users = users.withColumn(
        "quota", F.least(F.floor(size * float(settings.validation_fraction)), size - 1)
    )
    if settings.max_validation_users is None:
        return users
    sampled = _sample_users(
        users.filter("quota > 0"),
        settings.max_validation_users,
        settings.seed,
        "holdout users",
    )
    return (
        users.drop("quota")
        .join(sampled.drop("size"), "user_id", "left")
        .fillna({"quota": 0})
    )


def _assign_split_labels(ratings: DataFrame, users: DataFrame, seed: int) -> DataFrame:
    """Rank each user's rows by a random draw; the first ``quota`` get the user's ``label``, and the rest 'train'."""
    users = materialize(users, "split-quotas")
    row_limit = get_group_row_limit(ratings.sparkSession)
    randomized = ratings.join(users, "user_id").withColumn(
        "draw", deterministic_uniform(seed, "holdout rows", *USER_MOVIE_KEYS)
    )
    if users.filter(F.col("size") > row_limit).isEmpty():
        ranked = randomized.withColumn("place", _row_number_by_draw("user_id"))
    else:
        ranked = _rank_with_range_partitions(randomized, row_limit)
    split = F.when(F.col("place") <= F.col("quota"), F.col("label")).otherwise(TRAIN)
    return ranked.select(*ratings.columns, split.alias("split"))


def _row_number_by_draw(*keys: str) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "movie_id"))


def _rank_with_range_partitions(ratings: DataFrame, row_limit: int) -> DataFrame:
    """Rank histories too large for one task within ranges of ``draw``, offset by the row counts of earlier ranges."""
    ratings = ratings.withColumn(
        "range", F.floor(F.col("draw") * F.ceil(F.col("size") / row_limit))
    )
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ratings.filter(F.col("size") > row_limit)
        .groupBy("user_id", "range")
        .count()
        .select(
            "user_id", "range", F.sum("count").over(preceding_window).alias("offset")
        )
    )
    return (
        ratings.repartition("user_id", "range")
        .join(offsets, ["user_id", "range"], "left")
        .withColumn(
            "place",
            F.coalesce("offset", F.lit(0)) + _row_number_by_draw("user_id", "range"),
        )
    )
