"""Queries that deduplicate, profile and split the rating logs and build the interaction matrix."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import catalog, ratings, splits
from matinee.plans.splitting import split_and_save
from matinee.queries.inputs import QueryInputs


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating per user and movie."""
    return ratings.get_latest_ratings(QueryInputs(spark, data_dir).table("ratings"))


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of rows, users, movies, pairs and latest ratings in the training and holdout logs."""
    return _summarize_train_and_holdout(QueryInputs(spark, data_dir), ratings.profile)


def ratings_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies and pairs in both logs. Use when exact counts are too expensive."""
    return _summarize_train_and_holdout(
        QueryInputs(spark, data_dir), ratings.approximate_profile
    )


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 30% of each user's ratings, validate the split and write both sets."""
    inputs = QueryInputs(spark, data_dir)
    return split_and_save(_load_current_ratings(inputs), inputs.output_dir()).rows


def split_capped_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out ratings for at most 50 sampled users, validate the split and write both sets."""
    inputs = QueryInputs(spark, data_dir)
    return split_and_save(
        _load_current_ratings(inputs),
        inputs.output_dir(),
        splits.SplitSettings(max_validation_users=50),
    ).rows


def cold_cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cold-start split that holds out all ratings of 60 active users and some ratings of 50 others."""
    return splits.cold_cohort_split(
        _load_current_ratings(QueryInputs(spark, data_dir)).drop("rated_at")
    )


def split_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the training and holdout logs for leaked user-movie pairs and IDs missing from training."""
    inputs = QueryInputs(spark, data_dir)
    train, holdout = (
        inputs.table(name).filter(ratings.is_valid_rating())
        for name in ("ratings", "holdout_ratings")
    )
    return splits.audit_split(train, holdout)


def known_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest holdout ratings of users seen in training, used to evaluate models without routing."""
    inputs = QueryInputs(spark, data_dir)
    train = inputs.table("ratings").filter(ratings.is_valid_rating())
    return ratings.of_users(inputs.holdout().drop("superseded_rows"), train)


def unseen_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seen and unseen training movies per user. Users with too few unseen candidates get shorter lists."""
    train = QueryInputs(spark, data_dir).train()
    seen_counts = train.rows.groupBy("user_id").agg(F.count("*").alias("seen_movies"))
    return seen_counts.withColumn(
        "unseen_movies", train.movie_count - F.col("seen_movies")
    )


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse user-item matrix with contiguous indices from the latest ratings of catalog movies."""
    inputs = QueryInputs(spark, data_dir)
    return catalog.interaction_matrix(
        _load_current_ratings(inputs).drop("rated_at"), inputs.catalog()
    )


def _load_current_ratings(inputs: QueryInputs) -> DataFrame:
    return ratings.get_latest_ratings(inputs.table("ratings")).drop("superseded_rows")


def _summarize_train_and_holdout(
    inputs: QueryInputs, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    train, holdout = (
        summarize(inputs.table(name)).select(F.lit(name).alias("table_name"), "*")
        for name in ("ratings", "holdout_ratings")
    )
    return train.union(holdout)
