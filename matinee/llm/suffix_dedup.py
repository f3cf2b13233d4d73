"""Byte-level deduplication against earlier documents, using matching statistics over run-length indexes.

1. Anchors (:mod:`matinee.llm.byte_anchors`) assign identical windows to one *region* (the ``home`` column): a
   range of the earliest document that may contain them. Only segments whose anchors occur more than once are
   shuffled to that region's partition.
2. Each task builds a run-length index (:mod:`matinee.llm.run_length_index`) of the regions' own *reference*
   segments and streams all other segments through it as *probes* (``is_visitor``). A matching statistic of a
   full window marks a duplicate. The probes of a skewed region are salted across tasks, each with its own index.
3. A window not found in its region may still duplicate another document. Those windows are reprocessed with
   longer anchors, ultimately using the whole window as the anchor, until all are resolved.

Hashes are only used to co-locate texts. Every match is verified on the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    split_by_cost,
    values,
)
from matinee.llm.byte_anchors import (
    WINDOWS_PER_REGION,
    Anchoring,
    compute_region_id,
    assign_block_regions,
)
from matinee.llm.documents import DOCUMENT_KEY, key_columns, select_texts
from matinee.llm.run_length_index import RunLengthIndex, Strings
from matinee.llm.tasks import (
    small_arrow_batches,
    split_batches_by_bytes,
    infer_task_count,
)
from matinee.operators.skew import SALT_COLUMN, Salts
from matinee.session import disable_broadcast, repartition_across_cores
from matinee.sources.scratch import materialize, workspace
from matinee.validation import require_positive

WINDOW_BYTES = 50
SEGMENTS_PER_TASK = 10_000

_SEGMENT_SCHEMA = (
    "key_id long, key_hash long, start long, text binary, home long, is_visitor boolean"
)
_MATCH_SCHEMA = "key_id long, key_hash long, start long, length long, source_id long, source_start long, text binary"
_BYTES_PER_BATCH = 2**20


def find_repeated_bytes(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    segments_per_task: int = SEGMENTS_PER_TASK,
) -> DataFrame:
    """Return matches covering every ``window``-byte sequence that also occurs in a document with a smaller ``doc_id``.

    Each row is one match: the document's key columns, ``start`` (zero-based) and ``length`` in UTF-8 bytes, and
    the ``source_id`` and ``source_start`` of the same bytes in the earliest document containing them. Matches
    may overlap. ``segments_per_task`` is the approximate maximum number of copies of one passage that a task
    processes and does not affect coverage. Empty input gives no matches.
    """
    require_positive(window=window, segments_per_task=segments_per_task)
    keyed_texts = select_texts(documents, *key_columns()).filter("doc_id IS NOT NULL")
    chunks = keyed_texts.select(
        *DOCUMENT_KEY,
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary"),
    )
    spark = documents.sparkSession
    anchoring = Anchoring.sparsest(window)
    pass_results = []
    with workspace(spark, "repeated-bytes") as persist_result, small_arrow_batches(
        spark
    ):
        n_windows = _count_windows(chunks, window)
        block_budget = anchoring.expected_blocks(n_windows)
        while n_windows or not pass_results:
            pass_results.append(
                _match_within_regions(chunks, anchoring, n_windows, segments_per_task)
            )
            chunks = (
                pass_results[-1]
                .filter("text IS NOT NULL")
                .select(*DOCUMENT_KEY, "start", "text")
            )
            n_windows = _count_windows(chunks, window)
            stride = 1 if n_windows <= block_budget else max(anchoring.stride // 3, 1)
            anchoring = Anchoring(window, stride, anchoring.seed + 1)
        return persist_result(
            reduce(DataFrame.union, pass_results)
            .filter("source_id < key_id")
            .drop("text")
        )


def remove_repeated_bytes(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    segments_per_task: int = SEGMENTS_PER_TASK,
) -> DataFrame:
    """Remove the matches of :func:`find_repeated_bytes`; return ``doc_id, n_bytes, n_removed, n_spans, kept``.

    ``kept`` is binary because a span boundary may split a multi-byte character, and ``n_spans`` counts the
    maximal removed runs. Duplicates are detected on the original input. There is one output row per input row,
    so empty input gives none, and other columns are ignored. A null text is treated as empty, a text shorter
    than one window is unchanged, and long texts are searched in full. Rows with the same id, including duplicate
    rows, are not deduplicated against each other. A row with a null id is neither modified nor used as a source.
    """
    join_key = F.xxhash64(*DOCUMENT_KEY)
    matches = find_repeated_bytes(documents, window, segments_per_task).withColumn(
        "piece", join_key
    )
    keyed_texts = select_texts(documents, *key_columns()).withColumn("piece", join_key)
    joined = keyed_texts.join(_group_by_piece(matches, "length"), "piece", "left")
    return joined.select(
        "doc_id", "key_id", F.col("text").cast("binary"), "entries"
    ).mapInArrow(
        _remove_byte_spans,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
    )


def _group_by_piece(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect ``entries`` per ``piece``. Spark groups much faster on one numeric key, so ids are checked later."""
    return disable_broadcast(
        entries.groupBy("piece").agg(
            F.collect_set(F.struct("key_id", "start", *extra_columns)).alias("entries")
        )
    )


def _extract_matching_entries(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row index, start and other fields of entries matching their row's id, sorted by row and start."""
    row = owners(np.asarray(pc.list_value_length(batch["entries"]).fill_null(0)))
    key_id, start, *extra_fields = (
        np.asarray(field, np.int64)
        for field in pc.list_flatten(batch["entries"]).flatten()
    )
    matching = np.flatnonzero(key_id == values(batch, "key_id")[row])
    matching = matching[np.argsort(row[matching] << 32 | start[matching])]
    return [column[matching] for column in (row, start, *extra_fields)]


def _count_windows(chunks: DataFrame, window: int) -> int:
    return (
        chunks.agg(F.sum(F.greatest(F.length("text") - window + 1, F.lit(0)))).first()[
            0
        ]
        or 0
    )


def _match_within_regions(
    chunks: DataFrame, anchoring: Anchoring, n_windows: int, segments_per_task: int
) -> DataFrame:
    """Match windows against their regions. Runs of unresolved windows are returned with a ``text`` and no source."""
    chunks = chunks.withColumn(
        "piece", F.xxhash64(*DOCUMENT_KEY, "start", F.length("text"))
    )
    window = anchoring.window
    with workspace(chunks.sparkSession, "matches") as persist_result:
        block_regions = assign_block_regions(
            chunks.select("key_id", "piece", "text"), anchoring, n_windows
        )
        candidates = chunks.join(
            _group_by_piece(block_regions, "windows", "home"), "piece"
        )
        segments = materialize(
            candidates.mapInArrow(
                partial(_extract_segments, window=window), _SEGMENT_SCHEMA
            ),
            "segments",
        )

        probes = segments.filter("is_visitor")
        references = segments.filter("NOT is_visitor")
        salts = Salts.weighed(probes, ["home"], segments_per_task)
        partitioned = repartition_across_cores(
            salts.copy(references).union(salts.deal(probes, [*DOCUMENT_KEY, "start"])),
            "home",
            SALT_COLUMN,
        )
        sorted_segments = partitioned.sortWithinPartitions(
            "home", SALT_COLUMN, "is_visitor"
        ).coalesce(infer_task_count(segments))
        return persist_result(
            sorted_segments.mapInArrow(
                partial(_stream_probe_segments, window=window), _MATCH_SCHEMA
            )
        )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text of each run of blocks assigned to the same region. Duplicate rows share their segments."""
    for batch in split_batches_by_bytes(batches):
        batch = batch.filter(
            _change_mask(values(batch, "key_id"), values(batch, "piece"))
        )
        strings, (row, start, n_windows, region) = Strings.of(
            batch["text"]
        ), _extract_matching_entries(batch)
        run_starts = np.flatnonzero(
            _change_mask(
                row,
                region,
                start // WINDOWS_PER_REGION,
                start - lengths_to_offsets(n_windows)[:-1],
            )
        )
        row = row[run_starts]
        start = start[run_starts]
        region = region[run_starts]
        length = np.add.reduceat(n_windows, run_starts) + window - 1
        for part in split_by_cost(length, _BYTES_PER_BATCH):
            yield pa.record_batch(
                _to_document_positions(batch, row[part], start[part])
                | {
                    "text": strings.excerpts(
                        strings.edges[row[part]] + start[part], length[part]
                    ),
                    "home": region[part],
                    "is_visitor": region[part]
                    != compute_region_id(
                        values(batch, "piece")[row[part]], start[part]
                    ),
                }
            )


def _stream_probe_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Match segments sorted by region, references first. Only the last region's references carry over between batches."""
    carryover = []
    for batch in split_batches_by_bytes(batches):
        probes = batch.filter(batch["is_visitor"])
        references = pa.concat_batches(
            [*carryover, batch.filter(pc.invert(batch["is_visitor"]))]
        )
        if probes.num_rows:
            yield _match_probe_segments(
                references.filter(pc.is_in(references["home"], probes["home"])),
                probes,
                window,
            )
        last_group_masks = [
            pc.equal(references[name], batch[name][-1])
            for name in ("home", SALT_COLUMN)
        ]
        carryover = [references.filter(pc.and_(*last_group_masks))]


def _match_probe_segments(
    references: pa.RecordBatch, probes: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Return a row for each run of probe windows that matches one location in the index or has no match.

    Identical probe texts are dictionary-encoded so that each is matched only once.
    """
    encoded = probes["text"].dictionary_encode()
    reference_texts = Strings.of(references["text"])
    probe_texts = Strings.of(encoded.dictionary)
    index = RunLengthIndex(reference_texts)
    match_lengths, pointers = index.matching_statistics(probe_texts, window)

    is_full_match = match_lengths == window
    is_run_start = _change_mask(
        is_full_match,
        (pointers - np.arange(len(pointers), dtype=np.int32)) * is_full_match,
    )
    is_run_start[probe_texts.edges[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    row, start = probe_texts.locate(run_starts)
    length = (
        np.minimum(
            np.append(run_starts[1:], len(is_run_start)) + window - 1,
            probe_texts.edges[row + 1],
        )
        - run_starts
    )
    run_starts, row, start, length = (
        column[length >= window] for column in (run_starts, row, start, length)
    )

    runs_per_text = np.bincount(row, minlength=len(encoded.dictionary))
    text_indices = np.asarray(encoded.indices)
    run_indices, row = concat_ranges(
        lengths_to_offsets(runs_per_text)[text_indices], runs_per_text[text_indices]
    ), owners(runs_per_text[text_indices])
    run_starts, start, length = (
        run_starts[run_indices],
        start[run_indices],
        length[run_indices],
    )
    is_matched = is_full_match[run_starts]
    source = _to_document_positions(
        references,
        *reference_texts.locate(index.places(pointers[run_starts] * is_matched)),
    )
    return pa.record_batch(
        _to_document_positions(probes, row, start)
        | {
            "length": length,
            "source_id": pc.if_else(is_matched, source["key_id"], None),
            "source_start": pc.if_else(is_matched, source["start"], None),
            "text": pc.if_else(
                is_matched, None, probe_texts.excerpts(run_starts, length * ~is_matched)
            ),
        }
    )


def _remove_byte_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        strings, (row, start, length) = Strings.of(
            batch["text"]
        ), _extract_matching_entries(batch)
        starts = strings.edges[row] + start
        ends = np.maximum.accumulate(starts + length)
        run_starts = np.flatnonzero(_change_mask(row) | (starts > np.roll(ends, 1)))
        row = row[run_starts]
        starts = starts[run_starts]
        ends = np.maximum.reduceat(ends, run_starts)

        interval_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(strings.data)
        )
        remaining_bytes = strings.data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        n_removed = np.bincount(row, ends - starts, batch.num_rows).astype(np.int64)
        remaining_texts = Strings(
            remaining_bytes, lengths_to_offsets(strings.lengths - n_removed)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": strings.lengths,
                "n_removed": n_removed,
                "n_spans": np.bincount(row, minlength=batch.num_rows),
                "kept": remaining_texts.excerpts(
                    remaining_texts.edges[:-1], remaining_texts.lengths
                ),
            }
        )


def _to_document_positions(
    batch: pa.RecordBatch, row_indices: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Convert offsets within the given rows' texts to key columns and a document-relative ``start``."""
    keys = {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
    return keys | {"start": pa.array(values(batch, "start")[row_indices] + offsets)}


def _change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return changed
