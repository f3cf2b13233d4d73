"""Substring deduplication by relative Lempel-Ziv parsing of the corpus against itself.

1. Texts are split into overlapping blocks, indexed by an anchor that identical word windows always share.
   Only the index is shuffled; a block whose anchor occurs once cannot contain a duplicate.
2. Blocks are partitioned by anchor, and each is greedily factorized against all blocks in its group
   (:mod:`matinee.llm.lempel_ziv`). Factors at least one window long are the duplicate spans.
3. A skewed anchor with too many blocks for one task, as with boilerplate, is salted into parts. Each part
   emits its distinct windows to a second pass, which matches identical windows across parts.

Hashes are only used to co-locate blocks. Factors are found by comparing the actual words.
"""

from collections.abc import Iterator
from itertools import chain, groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from matinee.llm.documents import (
    DOCUMENT_KEY,
    wrap_with_key,
    key_columns,
    text_or_empty,
    select_texts,
)
from matinee.llm.key_filter import KeyFilter
from matinee.llm.lempel_ziv import ReferenceDictionary, split_anchored_blocks
from matinee.llm.tasks import (
    as_bytes,
    map_rows,
    small_arrow_batches,
    split_batches_by_bytes,
    infer_task_count,
)
from matinee.llm.words import Words
from matinee.operators.skew import with_group_stats
from matinee.session import repartition_across_cores
from matinee.sources.scratch import materialize, workspace
from matinee.validation import require_positive

WINDOW_WORDS = 35
BLOCKS_PER_TASK = 500

_BLOCK_SCHEMA = "anchor long, part long, is_split boolean, key_id long, key_hash long, start long, text binary"
_FACTOR_SCHEMA = "key_id long, key_hash long, start long, length long, source_id long, source_start long, text binary"


def find_duplicate_spans(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    blocks_per_task: int = BLOCKS_PER_TASK,
) -> DataFrame:
    """Return factors covering every word window that also occurs elsewhere, including in the same document.

    Each row is one factor: the document's key columns, ``start`` (zero-based) and ``length`` in words, and the
    ``source_id`` and ``source_start`` of another occurrence. A null id is encoded as -1. Factors may overlap.
    ``blocks_per_task`` is the approximate maximum number of blocks parsed together and does not affect coverage.
    Empty input gives no factors.
    """
    require_positive(window=window, blocks_per_task=blocks_per_task)
    keyed_texts = select_texts(documents, *key_columns()).select(
        *DOCUMENT_KEY, F.col("text").cast("binary")
    )
    with workspace(documents.sparkSession, "duplicate-spans") as persist_result:
        index = materialize(_build_block_index(keyed_texts, window), "block-index")
        num_tasks = infer_task_count(index)
        candidates = materialize(
            _blocks_with_shared_anchors(index, blocks_per_task).coalesce(num_tasks),
            "shared-blocks",
        )
        blocks = map_rows(
            KeyFilter(candidates, "key_id")
            .hits(keyed_texts)
            .join(candidates, DOCUMENT_KEY),
            _extract_block_texts,
            _BLOCK_SCHEMA,
        )
        parsed = materialize(_parse(blocks, window, num_tasks), "factors")
        is_factor = F.col("text").isNull()
        cross_part_factors = _match_windows(
            parsed.filter(~is_factor), window, num_tasks
        )
        return persist_result(
            parsed.filter(is_factor).union(cross_part_factors).drop("text")
        )


def remove_duplicate_spans(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    blocks_per_task: int = BLOCKS_PER_TASK,
) -> DataFrame:
    """Remove every occurrence found by :func:`find_duplicate_spans`; return ``doc_id, n_words, n_removed, text``.

    There is one output row per input row, so empty input gives none, and other columns are ignored. Duplicates
    are detected on the original input, and the remaining text keeps its whitespace. A null text is treated as
    empty, a text shorter than one window is unchanged, and long texts are searched in full. Rows with null or
    equal ids are separate documents, so a duplicate row loses all its windows like any other copy.
    """
    candidates, unchanged = _with_spans(
        select_texts(documents), window, blocks_per_task
    )
    return _apply_span_removal(
        candidates.unionByName(unchanged, allowMissingColumns=True)
    ).select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.coalesce("rest", "row.text").alias("text"),
    )


def strip_duplicate_spans(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate spans as :func:`remove_duplicate_spans` does, preserving the input schema.

    Documents without duplicate spans are unchanged, and those that lose every word are dropped. A numeric
    ``n_chars`` column is updated to the new text length.
    """
    candidates, unchanged = _with_spans(documents, window, BLOCKS_PER_TASK)
    deduplicated = _apply_span_removal(candidates).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    if "n_chars" in documents.columns and isinstance(
        n_chars_type := documents.schema["n_chars"].dataType, NumericType
    ):
        row = row.withField(
            "n_chars",
            F.coalesce(F.length("rest").try_cast(n_chars_type), "row.n_chars"),
        )
    with workspace(
        documents.sparkSession, "stripped"
    ) as persist_result, small_arrow_batches(documents.sparkSession):
        return unchanged.select("row.*").union(
            persist_result(deduplicated.select(row.alias("row"))).select("row.*")
        )


def _build_block_index(keyed_texts: DataFrame, window: int) -> DataFrame:
    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            row_indices, blocks = split_anchored_blocks(
                Words(as_bytes(batch["text"])), window
            )
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in DOCUMENT_KEY} | blocks
            )

    return keyed_texts.mapInArrow(
        index_batches,
        "key_id long, key_hash long, anchor long, start long, length long, occurrences long",
    )


def _blocks_with_shared_anchors(index: DataFrame, blocks_per_task: int) -> DataFrame:
    stats = [
        F.sum("occurrences").alias("total"),
        F.ceil(F.count("*") / blocks_per_task).alias("parts"),
    ]
    shared_blocks = with_group_stats(
        index,
        ["anchor"],
        stats,
        spread_by=[*DOCUMENT_KEY, "start"],
        having=F.col("total") > 1,
    )
    return shared_blocks.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.array("anchor", "parts", "start", "length")).alias("blocks")
    )


def _extract_block_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, group in groupby(rows, itemgetter(0, 1)):
        # Rows with the same key share their spans, so two copies are enough to detect the duplication.
        for key_id, key_hash, text, blocks in islice(group, 2):
            words = text.split()
            for anchor, num_parts, start, length in blocks:
                part = hash((key_id, key_hash, start)) % num_parts
                yield anchor, part, num_parts > 1, key_id, key_hash, start, b" ".join(
                    words[start : start + length]
                )


def _parse(blocks: DataFrame, window: int, num_tasks: int) -> DataFrame:
    """Factorize the blocks. For salted anchors, also emit a row with the ``text`` of each distinct window."""

    def parse_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, _, is_split), group in groupby(rows, itemgetter(0, 1, 2)):
            *_, ids, hashes, starts, block_texts = zip(*group)
            reference = ReferenceDictionary(block_texts, window)
            for block, offset, length, source, source_offset in reference.factors():
                source_position = ids[source], starts[source] + source_offset
                yield ids[block], hashes[block], starts[
                    block
                ] + offset, length, *source_position, None
            if is_split:
                for text, block, offset in reference.distinct_windows():
                    yield ids[block], hashes[block], starts[
                        block
                    ] + offset, window, None, None, text

    sorted_blocks = repartition_across_cores(
        blocks, "anchor", "part"
    ).sortWithinPartitions("anchor", "part", *DOCUMENT_KEY, "start")
    return map_rows(sorted_blocks.coalesce(num_tasks), parse_partition, _FACTOR_SCHEMA)


def _match_windows(windows: DataFrame, window: int, num_tasks: int) -> DataFrame:
    """Return a factor for each window emitted by multiple parts. Identical windows are streamed, not buffered."""

    def match_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            first, *second = islice(group, 2)
            pairs = chain(
                zip([first], second), zip(chain(second, group), repeat(first))
            )
            for (_, *position), (_, source_id, _, source_start) in pairs:
                yield *position, window, source_id, source_start, None

    hashed = windows.select(
        "text", *DOCUMENT_KEY, "start", F.xxhash64("text").alias("hash")
    )
    sorted_windows = (
        repartition_across_cores(hashed, "hash")
        .sortWithinPartitions("hash", "text", *DOCUMENT_KEY, "start")
        .drop("hash")
    )
    return map_rows(sorted_windows.coalesce(num_tasks), match_partition, _FACTOR_SCHEMA)


def _with_spans(
    documents: DataFrame, window: int, blocks_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Split the struct-wrapped documents into candidates, joined to any ``spans``, and the rest, which skip the shuffle."""
    factors = find_duplicate_spans(documents, window, blocks_per_task)
    spans = factors.groupBy(*DOCUMENT_KEY).agg(
        F.flatten(F.collect_set(F.array("start", "length"))).alias("spans")
    )
    wrapped = wrap_with_key(documents)
    key_filter = KeyFilter(factors, "key_id")
    return key_filter.hits(wrapped).join(
        spans, DOCUMENT_KEY, "left"
    ), key_filter.misses(wrapped)


def _apply_span_removal(rows: DataFrame) -> DataFrame:
    """Return each struct-wrapped document with ``n_words``, ``n_removed`` and, if changed, its new text as ``rest``."""
    stripped = rows.select(
        "row",
        _remove_spans_column(text_or_empty("row.text"), F.col("spans")).alias("cut"),
    )
    return stripped.select(
        "row",
        "cut.n_words",
        "cut.n_removed",
        F.col("cut.rest").cast("string").alias("rest"),
    )


def _remove_spans_column(text: Column, spans: Column) -> Column:
    result_type = pa.struct(
        {"n_words": pa.int64(), "n_removed": pa.int64(), "rest": pa.binary()}
    )

    @F.arrow_udf("struct<n_words: long, n_removed: long, rest: binary>")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = [
            (
                _remove_word_spans(doc_text.as_py(), np.asarray(doc_spans.values))
                if doc_spans.is_valid
                else (len(doc_text.as_py().split()), 0, None)
            )
            for doc_text, doc_spans in zip(texts, span_lists)
        ]
        return pa.array(rows, result_type)

    # Marked nondeterministic only to stop Spark from evaluating the UDF again for a filter on its result.
    return remove_spans.asNondeterministic()(text.cast("binary"), spans)


def _remove_word_spans(
    text: bytes, starts_and_lengths: np.ndarray
) -> tuple[int, int, bytes]:
    """Remove the words in the given spans, along with their trailing whitespace."""
    word_starts = Words([text]).starts - 1
    starts, lengths = starts_and_lengths.reshape(-1, 2).T
    n_boundaries = len(word_starts) + 1
    is_removed = (
        np.cumsum(
            np.bincount(starts, minlength=n_boundaries)
            - np.bincount(starts + lengths, minlength=n_boundaries)
        )[:-1]
        > 0
    )
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(word_starts, prepend=0, append=len(text))
    )
    remaining = np.frombuffer(text, np.uint8)[keep_mask].tobytes()
    return (
        len(word_starts),
        int(is_removed.sum()),
        remaining.rstrip() if is_removed[-1] else remaining,
    )
