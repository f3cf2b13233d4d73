"""The ingestion job: load source CSV files into raw tables before cleaning, keeping every record and its position."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.parsing import is_missing
from matinee.operators.cleaning import MOVIE_COLUMNS
from matinee.operators.ratings import RATING_COLUMNS
from matinee.session import run_concurrently
from matinee.sources.csv import read_csv
from matinee.sources.filesystem import require_paths
from matinee.sources.outputs import save_output

_RAW_TABLE_COLUMNS = {"movies_raw": MOVIE_COLUMNS, "ratings_raw": RATING_COLUMNS}


def ingest_raw_files(
    spark: SparkSession, movies_path: str, ratings_path: str, output_dir: str
) -> DataFrame:
    """Save the Parquet tables ``movies_raw`` and ``ratings_raw``, and return their union with a ``table_name`` column.

    ``record_no`` is a record's 1-based position after the header. Fields remain strings, and missing values become
    null. Duplicate, invalid and empty records are preserved. Nothing is saved if a file or a column is missing.
    """
    require_paths(spark, movies_path, ratings_path)
    readers = [
        partial(_read, spark, *source)
        for source in zip((movies_path, ratings_path), _RAW_TABLE_COLUMNS.values())
    ]
    writers = [
        partial(_save_parquet, rows, output_dir, name)
        for name, rows in zip(_RAW_TABLE_COLUMNS, run_concurrently(spark, *readers))
    ]
    movies, ratings = run_concurrently(spark, *writers)
    return movies.unionByName(ratings, allowMissingColumns=True)


def _read(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    rows = read_csv(
        spark,
        path,
        ", ".join(f"{name} string" for name in fields),
        position="record_no",
        strict=False,
    )
    return rows.select(
        "record_no",
        *[F.when(~is_missing(F.col(name)), F.col(name)).alias(name) for name in fields],
    )


def _save_parquet(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    spark = rows.sparkSession
    path = save_output(spark, rows.write.format("parquet"), f"{output_dir}/{name}")
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .select(F.lit(name).alias("table_name"), "*")
    )
