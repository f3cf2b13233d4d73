"""Fixed-size counter arrays aggregated over a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matinee.functions.arrays import column_to_matrix, matrix_to_column, values
from matinee.llm.tasks import as_bytes, split_batches_by_bytes

COUNTERS_PER_SEGMENT = 2048

_SEGMENTS_PER_BATCH = 64
_SEGMENT_SCHEMA = "segment long, counts array<long>"


def aggregate_counters(
    corpus: DataFrame, index_fn: Callable[[list[bytes]], np.ndarray], num_segments: int
) -> np.ndarray:
    """Count how often ``index_fn`` returns each counter index over the ``text`` column, which must be non-null.

    Each task accumulates a local array. The partial arrays are shuffled and summed by segment, so only the
    final array is collected to the driver.
    """

    def to_batches(counters: np.ndarray) -> Iterator[pa.RecordBatch]:
        nonzero_segments = np.flatnonzero(counters.any(axis=1))
        for segment_ids in np.array_split(
            nonzero_segments, 1 + len(nonzero_segments) // _SEGMENTS_PER_BATCH
        ):
            yield pa.record_batch(
                {
                    "segment": segment_ids,
                    "counts": matrix_to_column(counters[segment_ids]),
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((num_segments, COUNTERS_PER_SEGMENT), np.int64)
        for batch in split_batches_by_bytes(batches):
            np.add.at(counters.ravel(), index_fn(as_bytes(batch["text"])), 1)
        yield from to_batches(counters)

    def sum_segments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros((num_segments, COUNTERS_PER_SEGMENT), np.int64)
        for batch in filter(len, batches):
            for segment, counts in zip(
                values(batch, "segment"), column_to_matrix(batch, "counts")
            ):
                counters[segment] += counts
        return counters

    partial_counts = (
        corpus.select("text")
        .mapInArrow(count_partition, _SEGMENT_SCHEMA)
        .repartition("segment")
    )
    totals = partial_counts.mapInArrow(
        lambda batches: to_batches(sum_segments(batches)), _SEGMENT_SCHEMA
    )
    return sum_segments(totals.toArrow().to_batches()).ravel()
