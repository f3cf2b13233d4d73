"""Pack tokenised documents into training sequences without splitting documents that fit in one sequence.

Spark builds a histogram of piece lengths, :mod:`matinee.llm.bin_plan` bin-packs that histogram for the whole
corpus at once, and each piece is assigned a slot in the plan by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.arrays import lengths_to_offsets, owners, concat_ranges
from matinee.llm.bin_plan import BinGroup, plan_bins
from matinee.llm.documents import select_texts
from matinee.llm.tasks import (
    as_bytes,
    broadcast_worker_singleton,
    split_batches_by_bytes,
)
from matinee.llm.word_encoder import text_encoder
from matinee.sources.scratch import materialize
from matinee.validation import require_columns, require_positive

SEQUENCE_TOKENS = 2048

# Bytes of text encoded per batch; the encoder's arrays use dozens of times as much memory.
_ENCODE_BATCH_BYTES = 2**17

# Rank pieces of the same length in independent partitions of bounded size to avoid skew,
# especially from full-length pieces.
_MIN_PARTS = 1024
_PIECES_PER_PART = 10_000

_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "per_sequence",
]


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Encode each text with a ``tokenizers`` file, append ``eos_token_id`` and split it into ``capacity``-token pieces.

    Returns ``doc_id, piece, start, length, token_ids``; only a document's last piece may be shorter than
    ``capacity``. A null or empty text produces just the EOS token. Duplicate rows and rows with null ids are
    treated as separate documents. Other columns are ignored, and empty input gives empty output.
    """
    require_positive(capacity=capacity)
    get_encoder = broadcast_worker_singleton(
        documents.sparkSession, Path(tokenizer_path).read_text("utf-8"), text_encoder
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, size_bytes=_ENCODE_BATCH_BYTES):
            token_ids, token_counts = get_encoder()(as_bytes(batch["text"]))
            token_ids, token_counts = (
                np.insert(token_ids, token_counts.cumsum(), eos_token_id),
                token_counts + 1,
            )
            n_pieces = -(-token_counts // capacity)
            doc_indices = owners(n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "token_ids": [
                        token_ids[start:end].tobytes()
                        for start, end in pairwise(lengths_to_offsets(lengths).tolist())
                    ],
                }
            )

    return select_texts(documents).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack pieces into sequences of ``capacity`` tokens, adding or replacing ``sequence_id`` and ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; a null or out-of-range
    length raises ``ValueError``. Sequences are numbered from 0 and have no gaps. Every row gets its own slot,
    including duplicates, and pieces of equal length are distributed by a hash of their ids. Empty input gives
    no sequences. At most ``capacity`` counts are collected to the driver.
    """
    require_columns(pieces.columns, ["doc_id", "piece", "length"], "pieces")
    nested = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("long"), F.struct("*").alias("row")
    )
    materialized = materialize(nested, "pieces")
    is_valid = F.col("length").between(1, capacity)
    histogram = dict(
        materialized.groupBy(F.when(is_valid, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(histogram, capacity))
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    n_partitions = max(
        _MIN_PARTS, max(histogram.values(), default=0) // _PIECES_PER_PART
    )
    return (
        _rank_within_length(materialized, n_partitions)
        .join(F.broadcast(slots), join_condition)
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: ``sequence_id, token_ids, doc_ids, offsets``.

    The document start offsets let a trainer mask attention across document boundaries.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame, n_partitions: int) -> DataFrame:
    pieces = pieces.withColumn(
        "part", F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.lit(n_partitions))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    base_rank = (cumulative_count - F.col("count")).alias("base")
    partition_offsets = (
        pieces.groupBy("length", "part").count().select("length", "part", base_rank)
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("row.doc_id", "row.piece")
    )
    return pieces.join(partition_offsets, ["length", "part"]).withColumn(
        "rank", F.col("base") + row_number - 1
    )


def _build_slot_table(plan: list[BinGroup]) -> pa.Table:
    """Build a lookup table from length and rank range to sequence position, with one row per run in the plan.

    The table's size is bounded by the sequence capacity.
    """
    rows, first_sequence, next_rank = [], 0, Counter()
    for bin_group in plan:
        offset = 0
        for length, per_sequence in bin_group.runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * bin_group.count,
                    first_sequence,
                    offset,
                    per_sequence,
                )
            )
            next_rank[length] += per_sequence * bin_group.count
            offset += per_sequence * length
        first_sequence += bin_group.count
    columns = [
        pa.array([row[index] for row in rows], pa.int64())
        for index in range(len(_SLOT_COLUMNS))
    ]
    return pa.table(columns, names=_SLOT_COLUMNS)
