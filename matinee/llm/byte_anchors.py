"""Co-locate identical byte windows without emitting a row per window.

A window's *anchor* is the hash of a content-defined substring, selected with the mod-minimizer scheme
(Groot Koerkamp and Pibiri, 2024). Identical windows have the same anchor. Adjacent windows usually do too,
in which case they form a *block*. An anchor's *region* (the ``home`` column) is the text range where it occurs
in the document with the smallest id. All blocks of a duplicated passage therefore map to the same region and
are shuffled there as one segment.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    GOLDEN_GAMMA,
    to_list_column,
    mix64,
    concat_ranges,
    values,
)
from matinee.llm.run_length_index import Strings
from matinee.operators.skew import skew_join
from matinee.session import get_parallelism
from matinee.sources.scratch import materialize

# Maximum number of windows in a region, which bounds the amount of text indexed for it.
WINDOWS_PER_REGION = 2**14

_CELL_BYTES = 8
# Number of windows anchored at a time; small enough to fit in the CPU cache.
_SLICE_WINDOWS = 2**15
# Number of blocks a task sorts at a time, both before and after the shuffle.
_BLOCKS_PER_BATCH = 2**19

# Within a sorted batch, only one block per anchor, from the smallest document id, is sent to the anchor's
# bucket. It is either unique (_ALONE), represents duplicates within its document (_REPEATED), or represents
# several documents (_DELEGATE). The other blocks are _DEFERRED.
_ALONE, _REPEATED, _DELEGATE, _DEFERRED = range(4)

_BLOCK_COLUMNS = dict(
    anchor="long",
    key_id="long",
    piece="long",
    start="int",
    windows="short",
    role="byte",
)
_BUCKET_SCHEMA = "bucket int, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _BLOCK_COLUMNS.items()
)
_ASSIGNED_BLOCK_SCHEMA = (
    ", ".join(f"{name} {dtype}" for name, dtype in _BLOCK_COLUMNS.items())
    + ", home long"
)


@dataclass(frozen=True)
class Anchoring:
    """An anchoring scheme where up to ``stride`` consecutive windows share an anchor.

    With a stride of 1, each anchor is the hash of the whole window.
    """

    window: int
    stride: int
    seed: int = 0

    @classmethod
    def sparsest(cls, window: int) -> "Anchoring":
        """Create a scheme with anchors of just over half a window, which are sparse but rarely match by chance."""
        return cls(window, max((window - _CELL_BYTES) // 2 + 1, 1))

    def expected_blocks(self, n_windows: int) -> float:
        """Estimate the number of blocks formed by ``n_windows`` windows."""
        return min(n_windows, 1.5 * n_windows / self.stride)

    def blocks(
        self, texts: Strings
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of text index, start, window count and anchor for blocks covering each window exactly once."""
        last_starts = texts.edges[1:] - self.window
        region_counts = (
            np.maximum(texts.lengths - self.window, -1) // WINDOWS_PER_REGION + 1
        )
        region_starts = (
            np.repeat(texts.edges[:-1], region_counts)
            + concat_ranges(0, region_counts) * WINDOWS_PER_REGION
        )
        for offset in range(0, len(texts.data) - self.window + 1, _SLICE_WINDOWS):
            data = texts.data[offset : offset + _SLICE_WINDOWS + self.window - 1]
            kmers = np.ndarray(
                len(data),
                "<u8",
                np.append(data, np.zeros(_CELL_BYTES, np.uint8)),
                strides=1,
            ).copy()
            anchor_pos = self._chosen_places(kmers)
            is_region_start = np.zeros(len(anchor_pos), bool)
            is_region_start[
                region_starts[
                    slice(
                        *np.searchsorted(
                            region_starts, [offset, offset + len(anchor_pos)]
                        )
                    )
                ]
                - offset
            ] = True
            block_pos = np.flatnonzero(
                is_region_start | np.append(True, anchor_pos[1:] != anchor_pos[:-1])
            )
            text_idx, start = texts.locate(block_pos + offset)
            in_bounds = block_pos + offset <= last_starts[text_idx]
            block_pos = block_pos[in_bounds]
            text_idx = text_idx[in_bounds]
            start = start[in_bounds]
            anchors = self._hashes(kmers, anchor_pos[block_pos].astype(np.int64))
            # In repetitive text the anchor position can advance while its hash stays the same; merge those blocks.
            is_new_block = is_region_start[block_pos] | (
                np.diff(anchors, prepend=~anchors[:1]) != 0
            )
            block_pos = block_pos[is_new_block] + offset
            text_idx = text_idx[is_new_block]
            n_windows = (
                np.minimum(
                    np.append(block_pos[1:], offset + len(anchor_pos)),
                    last_starts[text_idx] + 1,
                )
                - block_pos
            )
            yield text_idx, start[is_new_block], n_windows, anchors[is_new_block].view(
                np.int64
            )

    def _chosen_places(self, kmers: np.ndarray) -> np.ndarray:
        """Return each window's anchor position: the window start plus its minimizer's offset modulo the stride."""
        # Pack each k-mer's hash and position into one integer, using the narrowest dtype the positions allow.
        dtype, half_bits = (
            (np.uint32, 16) if self.window <= _SLICE_WINDOWS else (np.uint64, 32)
        )
        positions = np.arange(len(kmers), dtype=dtype)
        n_windows = len(kmers) - self.window + 1
        if self.stride == 1:
            return positions[:n_windows]
        minimizers = (kmers * GOLDEN_GAMMA >> 64 - half_bits).astype(
            dtype
        ) << half_bits | positions
        covered = 1
        kmers_per_window = self.window - _CELL_BYTES + 1
        while covered < kmers_per_window:
            step = min(covered, kmers_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        minimizer_pos = minimizers[:n_windows] & dtype(2**half_bits - 1)
        return (
            minimizer_pos
            - (minimizer_pos - positions[:n_windows]) // self.stride * self.stride
        )

    def _hashes(self, kmers: np.ndarray, positions: np.ndarray) -> np.ndarray:
        anchor_length = self.window - self.stride + 1
        hashes = mix64(np.full(1, self.seed, np.uint64))
        for offset in range(0, anchor_length, _CELL_BYTES):
            excess_bits = np.uint64(8 * max(offset + _CELL_BYTES - anchor_length, 0))
            hashes = mix64(hashes + (kmers[positions + offset] << excess_bits))
        return hashes


def compute_region_id(piece_hash: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Return the id of the region in which each block starts, given its piece hash and start offset."""
    return mix64(
        piece_hash.view(np.uint64) + (start // WINDOWS_PER_REGION).astype(np.uint64)
    ).view(np.int64)


def assign_block_regions(
    pieces: DataFrame, anchoring: Anchoring, n_windows: int
) -> DataFrame:
    """Return ``key_id, piece, start, windows, home`` for blocks whose anchor may occur in multiple documents.

    ``pieces`` has the columns ``key_id`` (document id), ``piece`` (row hash) and ``text`` (binary), and contains
    ``n_windows`` windows in total. A task sends each anchor to its bucket only once per batch, so boilerplate
    does not skew the buckets. The remaining blocks get their region from a join on the anchor.
    """
    spark = pieces.sparkSession
    min_buckets = math.ceil(anchoring.expected_blocks(n_windows) / _BLOCKS_PER_BATCH)
    buckets = max(min_buckets, spark.sparkContext.defaultParallelism)
    bucketed = pieces.mapInArrow(
        partial(_bucket_blocks, anchoring=anchoring, buckets=buckets), _BUCKET_SCHEMA
    )
    by_bucket = bucketed.repartitionById(
        min(buckets, get_parallelism(spark)), "bucket"
    ).groupBy("bucket")
    blocks = materialize(
        by_bucket.applyInArrow(_assign_bucket_regions, _ASSIGNED_BLOCK_SCHEMA),
        "homed-blocks",
    )

    anchor_regions = (
        blocks.filter(F.col("role").isin(_REPEATED, _DELEGATE))
        .select("anchor", "home")
        .distinct()
    )
    deferred = blocks.filter(F.col("role") == _DEFERRED).drop("home")
    deferred = skew_join(deferred, anchor_regions, ["anchor"], ["piece", "start"])
    return (
        blocks.filter(F.col("role") != _DEFERRED)
        .unionByName(deferred)
        .drop("anchor", "role")
    )


def _bucket_blocks(
    batches: Iterable[pa.RecordBatch], anchoring: Anchoring, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Extract and hash-partition the blocks, yielding batches with one row of arrays per bucket."""
    for blocks in _coalesce_block_batches(_extract_blocks(batches, anchoring)):
        blocks = blocks.take(np.argsort(values(blocks, "anchor")))
        _, sizes, min_id_rows, is_multi_doc = _group_by_anchor(blocks)
        role = np.full(blocks.num_rows, _DEFERRED, np.int8)
        role[min_id_rows] = np.select(
            [is_multi_doc, sizes > 1], [_DELEGATE, _REPEATED], _ALONE
        )
        bucket = (
            np.where(
                role == _DEFERRED, values(blocks, "piece"), values(blocks, "anchor")
            )
            % buckets
        )
        bucket = bucket.astype(np.min_scalar_type(buckets))
        blocks = blocks.append_column("role", pa.array(role)).take(
            np.argsort(bucket, kind="stable")
        )
        bucket_ids, lengths = np.unique(bucket, return_counts=True)
        list_columns = {
            name: to_list_column(blocks[name], lengths) for name in _BLOCK_COLUMNS
        }
        yield pa.record_batch({"bucket": bucket_ids.astype(np.int32)} | list_columns)


def _extract_blocks(
    batches: Iterable[pa.RecordBatch], anchoring: Anchoring
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, start, n_windows, anchor in anchoring.blocks(
            Strings.of(batch["text"])
        ):
            keys = {name: batch[name].take(row_idx) for name in ("key_id", "piece")}
            span = {
                "start": start.astype(np.int32),
                "windows": n_windows.astype(np.int16),
            }
            yield pa.record_batch({"anchor": anchor} | keys | span)


def _coalesce_block_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= _BLOCKS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def _group_by_anchor(blocks: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Group blocks that are already sorted by anchor.

    For each group, return its first row index, its row count, the index of a row with the smallest document
    id, and whether it spans multiple documents.
    """
    anchors = values(blocks, "anchor")
    doc_ids = values(blocks, "key_id")
    group_starts = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
    sizes = np.diff(group_starts, append=len(anchors))
    min_id_rows = np.flatnonzero(
        doc_ids == np.repeat(np.minimum.reduceat(doc_ids, group_starts), sizes)
    )
    min_id_rows = min_id_rows[np.searchsorted(min_id_rows, group_starts)]
    return (
        group_starts,
        sizes,
        min_id_rows,
        np.maximum.reduceat(doc_ids, group_starts) > doc_ids[min_id_rows],
    )


def _assign_bucket_regions(bucket: pa.Table) -> pa.Table:
    """Return a bucket's blocks that need matching, with their regions; deferred blocks get a null region."""
    blocks = pa.table({name: pc.list_flatten(bucket[name]) for name in _BLOCK_COLUMNS})
    deferred = blocks.filter(pc.field("role") == _DEFERRED)
    blocks = blocks.filter(pc.field("role") != _DEFERRED)
    blocks = blocks.take(np.argsort(values(blocks, "anchor")))

    (group_starts, sizes, min_id_rows, is_multi_doc), roles = _group_by_anchor(
        blocks
    ), values(blocks, "role")
    region_ids = compute_region_id(
        values(blocks, "piece")[min_id_rows], values(blocks, "start")[min_id_rows]
    )
    is_shared = is_multi_doc | (np.maximum.reduceat(roles, group_starts) == _DELEGATE)
    blocks = blocks.set_column(
        0, "anchor", pa.array(values(blocks, "anchor"), mask=roles == _ALONE)
    )
    assigned = blocks.append_column(
        "home", pa.array(np.repeat(region_ids, sizes))
    ).filter(np.repeat(is_shared, sizes))
    return pa.concat_tables([assigned, deferred], promote_options="default")
