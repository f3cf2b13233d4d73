"""Conversions between Arrow batches and numpy arrays for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowBatch = pa.RecordBatch | pa.Table

# The odd number closest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def values(batch: ArrowBatch, col_name: str) -> np.ndarray:
    """Return a column as a numpy array. The column must not contain nulls."""
    return np.asarray(batch.column(col_name))


def flatten_list_column(
    batch: ArrowBatch, col_name: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the list length of each row."""
    column = batch.column(col_name)
    return np.asarray(pc.list_flatten(column)), np.asarray(
        pc.list_value_length(column), dtype=np.int64
    )


def column_to_matrix(batch: ArrowBatch, col_name: str) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_list_column(batch, col_name)[0].reshape(batch.num_rows, -1)


def to_list_column(
    elements: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Build a list column from flat elements and row lengths; the inverse of :func:`flatten_list_column`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), elements
    )


def matrix_to_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column; the inverse of :func:`column_to_matrix`."""
    return to_list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each flattened element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(numbers: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; much faster than ``np.unique`` when most values are unique."""
    sorted_values = np.sort(numbers)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def lookup_id_indices(
    batch: ArrowBatch, col_name: str, sorted_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map a list column of ids to flat indices into ``sorted_ids`` and row offsets, dropping unknown ids."""
    ids, lengths = flatten_list_column(batch, col_name)
    indices = np.searchsorted(sorted_ids, ids)
    found = indices < len(sorted_ids)
    found[found] = sorted_ids[indices[found]] == ids[found]
    return indices[found], lengths_to_offsets(found)[lengths_to_offsets(lengths)]


def iter_chunks(batch: ArrowBatch, max_rows: int) -> Iterator[ArrowBatch]:
    """Yield consecutive slices of at most ``max_rows`` rows; a limit below 1 is treated as 1."""
    max_rows = max(max_rows, 1)
    for start in range(0, batch.num_rows, max_rows):
        yield batch.slice(start, max_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows; the last table may have fewer."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + batch.num_rows) >= min_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer).combine_chunks()


def iter_groups(batch: ArrowBatch, col_name: str) -> Iterator[tuple[int, ArrowBatch]]:
    """Group by an integer column and yield ``(key, rows)``, preserving row order within each group."""
    batch = batch.sort_by(col_name)
    for key, start, count in zip(
        *np.unique(batch[col_name], return_index=True, return_counts=True)
    ):
        yield int(key), batch.slice(start, count)


def sort_by_array_length(batch: ArrowBatch, col_name: str) -> ArrowBatch:
    """Sort rows by the length of a list column, so that rows of similar cost end up in the same chunk."""
    return batch.take(pc.sort_indices(pc.list_value_length(batch.column(col_name))))


def split_by_cost(costs: np.ndarray, budget: int) -> list[slice]:
    """Split items into consecutive slices costing about ``budget`` each; one expensive item can exceed it."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(costs)])]


def deterministic_noise(
    ids: np.ndarray, width: int, seed: int, stream: int
) -> np.ndarray:
    """Generate ``width`` uniform values in [-1, 1) per id; an id gets the same values in every task."""
    offsets = np.random.default_rng([seed, stream]).integers(
        2**64, size=width, dtype=np.uint64
    )
    return (
        mix64(ids.astype(np.uint64)[:, None] * GOLDEN_GAMMA + offsets) >> np.uint64(11)
    ) / 2.0**52 - 1


def mix64(bits: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively, so that every input bit affects every output bit."""
    # The shifts and multipliers come from the SplitMix64 generator.
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))
