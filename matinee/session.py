"""Spark session setup, configuration accessors, and broadcast and concurrency helpers."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from itertools import islice
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES_KEY = "spark.matinee.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 2**20

GROUP_ROWS_KEY = "spark.matinee.groupRows"
DEFAULT_GROUP_ROWS = 1_000_000

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs run many small query plans that repeat across iterations and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per-row hash table overhead in a broadcast join.
_HASH_ENTRY_BYTES = 64


def build_session(app_name: str = "matinee") -> SparkSession:
    """Return the active session unchanged, or create one with :data:`RECOMMENDED_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum bytes of movie-side data per task; larger data is sharded or joined.

    Broadcast data is collected on the driver first, so this is capped at half of any ``spark.driver.maxResultSize``.
    """
    configured_bytes = int(
        spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    max_result_bytes = spark._jsc.getConf().getSizeAsBytes(
        "spark.driver.maxResultSize", "1g"
    )
    return (
        min(configured_bytes, max_result_bytes // 2)
        if max_result_bytes
        else configured_bytes
    )


def broadcast_if_small(
    df: DataFrame, row_count: int, numbers_per_row: int = 2
) -> DataFrame:
    """Hint a broadcast join if ``row_count`` rows fit the broadcast limit, or a sort-merge join otherwise."""
    return (
        df.hint("broadcast")
        if fits_broadcast(df.sparkSession, row_count, numbers_per_row)
        else disable_broadcast(df)
    )


def fits_broadcast(
    spark: SparkSession, row_count: int, numbers_per_row: int = 2
) -> bool:
    """Return whether ``row_count`` rows of ``numbers_per_row`` 8-byte values fit the broadcast limit."""
    return row_count <= max_broadcast_rows(spark, numbers_per_row)


def max_broadcast_rows(spark: SparkSession, numbers_per_row: int = 2) -> int:
    """Return how many rows of ``numbers_per_row`` 8-byte values fit the broadcast limit."""
    return get_broadcast_limit(spark) // (8 * numbers_per_row + _HASH_ENTRY_BYTES)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast in the DataFrame's next join.

    Spark's size estimates do not account for the rows added by an ``explode`` or a Python task.
    """
    return df.hint("merge")


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, str(DEFAULT_GROUP_ROWS)))


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a compute-bound stage, regardless of its input size."""
    return max(
        get_core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the Spark jobs of independent steps concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [_submit(spark, pool, step) for step in steps]
        return [future.result() for future in futures]


def iter_concurrent_results(
    spark: SparkSession, steps: Iterable[Callable[[], Any]], at_once: int
) -> Iterator[Any]:
    """Yield the results of independent steps in submission order, running up to ``at_once`` concurrently.

    Once a failure is detected, no more steps are submitted. It is raised after the in-flight results are yielded.
    """
    pending_steps, first_error = iter(steps), None
    with ThreadPoolExecutor(at_once) as pool:
        futures = deque(
            _submit(spark, pool, step) for step in islice(pending_steps, at_once)
        )
        while futures:
            future = futures.popleft()
            first_error = first_error or future.exception()
            if first_error is None:
                futures.extend(
                    _submit(spark, pool, step) for step in islice(pending_steps, 1)
                )
            if future.exception() is None:
                yield future.result()
    if first_error is not None:
        raise first_error


def _submit(
    spark: SparkSession, pool: ThreadPoolExecutor, step: Callable[[], Any]
) -> Future:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
