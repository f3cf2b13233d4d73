"""Readers for the tables of a text corpus, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.sources.filesystem import get_size_bytes

# A file up to this size is usually a single row group, which cannot be split across tasks.
_SINGLE_TASK_BYTES = 128 * 2**20
_BYTES_PER_TASK = 2**20

_NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``.

    Text processing is expensive per byte, so a table stored as one small file is repartitioned across the cores.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and 2 * _BYTES_PER_TASK
        <= (size_bytes := get_size_bytes(spark, path))
        <= _SINGLE_TASK_BYTES
    ):
        return df.repartition(
            min(size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
        )
    return df


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % _NUM_FOLDS == 0, F.lit(False))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~is_held_out(F.col("doc_id"))
    ).select("doc_id")
