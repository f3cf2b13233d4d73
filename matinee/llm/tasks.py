"""Helpers for Python code that runs inside Spark tasks: batch sizing, shared vocabularies and bounded caches."""

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.functions.arrays import split_by_cost

Built = TypeVar("Built")

_ARROW_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def infer_task_count(materialized_df: DataFrame) -> int:
    """Return the table's file count or the default parallelism, whichever is larger.

    This gives enough tasks for output of a similar size without producing tiny files.
    """
    return max(
        len(materialized_df._jdf.inputFiles()),
        materialized_df.sparkSession.sparkContext.defaultParallelism,
    )


@contextmanager
def small_arrow_batches(spark: SparkSession, megabytes: int = 8) -> Iterator[None]:
    """Limit the Arrow batch size for jobs run in this context, unless the session already configures it."""
    if spark.conf.get(_ARROW_BATCH_KEY, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_KEY, megabytes * 2**20)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_KEY)


def release_free_memory() -> None:
    """Return this process's freed memory to the operating system.

    Workers are reused across tasks, so their allocators would otherwise stay at peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if os.name == "posix" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def broadcast_worker_singleton(
    spark: SparkSession, data: Any, build: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Broadcast fixed-size ``data`` and return a getter that lazily builds an object from it once per worker.

    These objects and their caches use much of a worker's memory. On small executors, run the jobs that use
    them with :func:`small_arrow_batches`.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_instance() -> Built:
        state = broadcast.value
        if "built" not in state:
            release_free_memory()
            state["built"] = build(state["data"])
            del state["data"]
            release_free_memory()
        return state["built"]

    return get_instance


class BoundedCache(dict):
    """Memoize a function's results for short keys, up to a fixed number of entries.

    Frequent words tend to appear early, so a full cache admits no new entries. It is cleared after many
    misses, in case the input language has changed.
    """

    _LONGEST_KEY = 48
    _MISSES_PER_ENTRY = 4

    def __init__(self, compute: Callable[[Any], Any], capacity: int = 690_000) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._misses = 0

    def __missing__(self, key: Any) -> Any:
        value = self._compute(key)
        self._misses += 1
        if len(self) < self._capacity:
            if len(key) <= self._LONGEST_KEY:
                self[key] = value
        elif self._misses > self._MISSES_PER_ENTRY * self._capacity:
            self.clear()
            self._misses = 0
        return value


def slice_by_bytes(column: pa.Array, size_bytes: int = _SLICE_BYTES) -> list[slice]:
    """Split a non-null string or binary column into consecutive slices of about ``size_bytes``, or one oversized value."""
    return split_by_cost(
        np.asarray(pc.binary_length(column), dtype=np.int64) + _ROW_OVERHEAD_BYTES,
        size_bytes,
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], by: str = "text", size_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into size-bounded batches, which limits the memory needed to process each one."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch.column(by), size_bytes):
            yield batch[row_slice]
    release_free_memory()


def as_bytes(column: pa.Array) -> list[bytes]:
    """Return the values of a string or binary column as raw bytes."""
    return column.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, using size-bounded Arrow batches.

    ``by`` names the large input column used to size the batches. It must not contain nulls.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches, by)
            for row in zip(*map(_to_python_values, batch.columns))
        )
        for output_rows in _batch_rows(transform(rows)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def _to_python_values(column: pa.Array) -> list:
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Sequence[tuple]]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row if isinstance(value, (str, bytes, list))
        )
        if buffer_bytes >= _SLICE_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer
