"""Queries that clean a raw batch and merge it into the stored tables."""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import cleaning
from matinee.operators.ratings import get_latest_ratings
from matinee.plans.cleaning import (
    CleaningSettings,
    Delivery,
    QualityThresholdError,
    save_movies,
    save_ratings,
    save_wide_movies,
)
from matinee.plans.merging import RatingTable, merge_movies, merge_ratings, movie_table
from matinee.queries.inputs import QueryInputs
from matinee.session import run_concurrently
from matinee.sources.csv import (
    read_csv,
    read_ratings,
    read_raw_movies,
    read_raw_ratings,
)
from matinee.sources.scratch import job_scope, keeps_only_result


@keeps_only_result
def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, invalid and valid values in each raw CSV field before cleaning."""
    movies_path, ratings_path = QueryInputs(spark, data_dir).as_csv(
        "movies_raw", "ratings_raw"
    )
    raw_tables = {
        "movies_raw": read_raw_movies(spark, movies_path),
        "ratings_raw": read_raw_ratings(spark, ratings_path),
    }
    movies_profile, ratings_profile = (
        cleaning.profile_field_quality(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in raw_tables.items()
    )
    return movies_profile.union(ratings_profile)


def clean_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw CSV files and return its one-row report."""
    inputs = QueryInputs(spark, data_dir)
    with job_scope(spark):
        output = Delivery.from_files(
            spark, *inputs.as_csv("movies_raw", "ratings_raw")
        ).save(inputs.output_dir())
    return spark.createDataFrame(pa.Table.from_pylist([asdict(output.report)]))


@keeps_only_result
def clean_strict_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of strict-mode cleaning with the default quality thresholds and two stricter sets."""
    inputs = QueryInputs(spark, data_dir)
    delivery = Delivery.from_files(spark, *inputs.as_csv("movies_raw", "ratings_raw"))
    ratios = {
        name: getattr(delivery.report, name)
        for name in ("orphan_ratio", "duplicate_ratio")
    }
    runs = []
    for run_no, (max_orphan_ratio, max_duplicate_ratio) in enumerate(
        [(0.05, 0.20), (0, 0), (1, 0)], start=1
    ):
        settings = CleaningSettings(
            tfidf=True,
            strict=True,
            max_orphan_ratio=max_orphan_ratio,
            max_duplicate_ratio=max_duplicate_ratio,
        )
        try:
            output = delivery.save(inputs.output_dir(), settings)
            outcome = {
                "verdict": "passed",
                "ratings_saved": read_ratings(spark, output.ratings_path).count(),
            }
        except QualityThresholdError as error:
            outcome = {"verdict": f"{error.ratio_name}_too_high", "ratings_saved": 0}
        runs.append({"run_no": run_no} | ratios | outcome)
    return spark.createDataFrame(pa.Table.from_pylist(runs)).withColumn(
        "run_no", F.col("run_no").cast("int")
    )


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned movies to CSV with release year and normalized title, then read them back."""
    inputs = QueryInputs(spark, data_dir)
    return read_csv(spark, *save_movies(inputs.delivered_movies(), inputs.output_dir()))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned ratings and their features to CSV, then read them back."""
    inputs = QueryInputs(spark, data_dir)
    return read_csv(
        spark, *save_ratings(inputs.delivery().featured_ratings(), inputs.output_dir())
    )


def movies_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned movies as a wide table with one-hot and TF-IDF columns per genre."""
    inputs = QueryInputs(spark, data_dir)
    return read_csv(
        spark,
        *save_wide_movies(inputs.delivered_movies(), inputs.output_dir(), tfidf=True),
    )


def rejected_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw movie rows dropped during cleaning, with the rejection reason."""
    return cleaning.get_rejected_movies(
        QueryInputs(spark, data_dir).table("movies_raw")
    )


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rating rows dropped during cleaning, with the rejection reason."""
    inputs = QueryInputs(spark, data_dir)
    return cleaning.get_rejected_ratings(
        inputs.table("ratings_raw"), inputs.delivered_movies()
    )


def merge_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table with the latest ratings, upsert the cleaned batch and return the merged table."""
    inputs = QueryInputs(spark, data_dir)
    table = RatingTable(spark, inputs.output_dir())
    delivery, _ = run_concurrently(
        spark,
        inputs.delivery,
        lambda: table.replace(get_latest_ratings(inputs.table("ratings"))),
    )
    return merge_ratings(table, delivery.ratings)


def merge_movie_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a table with the catalog, insert the batch's new movies and return the merged table."""
    inputs = QueryInputs(spark, data_dir)
    table = movie_table(spark, inputs.output_dir())
    table.replace(inputs.table("movies"))
    return merge_movies(table, inputs.delivered_movies())
