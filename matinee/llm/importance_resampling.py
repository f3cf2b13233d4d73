"""Sample documents that resemble a target corpus (Xie et al., 2023), using exact integer importance weights.

Word n-grams are hashed into buckets, and each bucket gets the log ratio of its relative frequency in the
target to that in the corpus. A document's bucket counts are split into bit planes, with one bit per bucket
for each power of two. The log ratios are split the same way, in two's complement. The dot product of counts
and log ratios is then a sum of population counts of ANDed planes, each scaled by a power of two.

The texts are scanned twice and never shuffled. Only one count per bucket is collected to the driver.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import iter_chunks, owners, values
from matinee.llm.documents import select_texts
from matinee.llm.tasks import as_bytes, split_batches_by_bytes
from matinee.operators.ordering import with_global_row_number
from matinee.session import run_concurrently
from matinee.sources.scratch import materialize
from matinee.validation import require_at_least, require_columns, require_fraction

# Log ratios, weights and scores are fixed-point logarithms, in thousandths.
_FIXED_POINT_SCALE = 1000
_PLANE_WORD_BITS = 64
# Maximum number of bucket counts, across all documents, that a task bit-slices at once.
_COUNTS_PER_BATCH = 2**21

# Translation table that lowercases word bytes and maps every other byte to a space.
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(0x100)
).lower()


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Space-joined n-grams of 1 to ``longest`` words, hashed into ``buckets`` by the CRC-32 of their UTF-8 bytes.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    buckets: int = 10_000
    longest: int = 1

    def __post_init__(self) -> None:
        require_at_least(1, buckets=self.buckets, longest=self.longest)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's word count and feature count, and the flattened bucket indices of all features."""
        words = [
            text.translate(_NORMALIZATION_TABLE).split() for text in as_bytes(texts)
        ]
        n_words = np.fromiter(map(len, words), np.int64, len(words))
        n_features = sum(
            np.maximum(n_words - extra_words, 0) for extra_words in range(self.longest)
        )
        hashes = np.fromiter(
            map(crc32, chain.from_iterable(map(self._runs, words))),
            np.uint32,
            n_features.sum(),
        )
        return n_words, n_features, hashes % np.uint32(self.buckets)

    def _runs(self, words: list[bytes]) -> Iterator[bytes]:
        higher_order_ngrams = (
            zip(*(words[offset:] for offset in range(n)))
            for n in range(2, self.longest + 1)
        )
        return chain(words, map(b" ".join, chain.from_iterable(higher_order_ngrams)))


def compute_bucket_counts(
    corpus: DataFrame, features: HashedNgramFeatures = HashedNgramFeatures()
) -> np.ndarray:
    """Count the features in each hash bucket across the ``text`` column."""
    require_columns(corpus.columns, ["text"], "the corpus")

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in split_batches_by_bytes(batches):
            totals += np.bincount(
                features.of(batch["text"])[2], minlength=features.buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "features": totals[totals > 0]}
        )

    partial_counts = (
        corpus.select(F.col("text").cast("string"))
        .dropna()
        .mapInArrow(count_partition, "bucket long, features long")
    )
    bucket_totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[values(bucket_totals, "bucket")] = values(bucket_totals, "features")
    return counts


def compute_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log ratio of add-one smoothed target to corpus frequency, floored to thousandths."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    ratios = (
        target
        * float(corpus_counts.sum() + len(corpus))
        / (corpus * float(target_counts.sum() + len(target)))
    )
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def compute_importance_weights(
    documents: DataFrame,
    log_ratios: np.ndarray,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Return ``doc_id, n_words, n_features, weight`` for each document.

    The weight is the floored mean log ratio of the document's features, or 0 if it has none.
    """
    ratio_planes, place_values = to_signed_bit_planes(log_ratios)

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in split_batches_by_bytes(batches)
            for chunk in iter_chunks(batch, _COUNTS_PER_BATCH // len(log_ratios))
        ):
            n_words, n_features, buckets = features.of(chunk["text"])
            sums = bit_sliced_dot(
                iter_count_bit_planes(n_features, buckets, len(log_ratios)),
                ratio_planes,
                place_values,
                chunk.num_rows,
            )
            count_columns = {"n_words": n_words, "n_features": n_features}
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"]}
                | count_columns
                | {"weight": sums // np.maximum(n_features, 1)}
            )

    return select_texts(documents).mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> DataFrame:
    """Sample ``percent`` of the documents with at least ``min_words`` words, by weight and without replacement.

    Returns the columns of :func:`compute_importance_weights` plus ``score`` and ``rank``. The score is the
    weight plus Gumbel noise determined by the seed and id. The rank is 1-based for sampled rows and null
    otherwise. Ties are broken in favour of the smaller id.

    The output has one row per input row, so empty input gives empty output. Other columns are ignored. Null
    or empty texts have no features, and long texts are not truncated. Duplicate rows are sampled individually.
    A null id gets the same noise as an empty id and sorts last in ties. An empty target is treated as a
    uniform distribution over the buckets.
    """
    require_fraction(percent=percent / 100)
    counts = run_concurrently(
        documents.sparkSession,
        lambda: compute_bucket_counts(documents, features),
        lambda: compute_bucket_counts(target, features),
    )
    weighted = compute_importance_weights(
        documents, compute_log_ratios(*counts), features
    )
    extra_columns = {
        "score": F.col("weight") + _gumbel_noise(seed),
        "serial": F.monotonically_increasing_id(),
    }
    scored = materialize(weighted.withColumns(extra_columns), "importance-scores")

    is_eligible = F.col("n_words") >= min_words
    sample_size, min_score = _compute_score_cutoff(scored.filter(is_eligible), percent)
    is_candidate = (
        is_eligible & (F.col("score") >= min_score) if sample_size else F.lit(False)
    )
    sort_keys = [F.desc("score"), F.asc_nulls_last("doc_id"), "n_features", "serial"]
    ranked = with_global_row_number(scored.filter(is_candidate), sort_keys, "rank")
    ranked = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return ranked.unionByName(
        scored.filter(~is_candidate), allowMissingColumns=True
    ).drop("serial")


def to_signed_bit_planes(log_ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the two's complement bit planes of integers and each plane's place value; the last is negative."""
    bits = np.arange(int(np.abs(log_ratios).max()).bit_length() + 1)
    padded = np.append(
        log_ratios, np.zeros(-len(log_ratios) % _PLANE_WORD_BITS, np.int64)
    )
    planes = np.packbits((padded >> bits[:, None]) & 1, axis=1, bitorder="little").view(
        "<u8"
    )
    return planes, np.where(bits == bits[-1], -1, 1) << bits


def iter_count_bit_planes(
    n_features: np.ndarray, buckets: np.ndarray, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(document indices, planes)`` for each bit of the bucket counts, least significant first.

    Only documents with that bit set in at least one bucket count are included.
    """
    words_per_plane = -(-n_buckets // _PLANE_WORD_BITS)
    flat_indices, counts = np.unique(
        owners(n_features) * words_per_plane * _PLANE_WORD_BITS + buckets,
        return_counts=True,
    )
    while len(flat_indices):
        word_index, bit_index = np.divmod(
            flat_indices[counts & 1 == 1], _PLANE_WORD_BITS
        )
        planes = np.zeros((len(n_features), words_per_plane), np.uint64)
        np.add.at(
            planes.ravel(), word_index, np.uint64(1) << bit_index.astype(np.uint64)
        )
        doc_indices = np.flatnonzero(planes.any(axis=1))
        yield doc_indices, planes[doc_indices]
        flat_indices = flat_indices[counts > 1]
        counts = counts[counts > 1] >> 1


def bit_sliced_dot(
    count_planes: Iterable[tuple[np.ndarray, np.ndarray]],
    ratio_planes: np.ndarray,
    place_values: np.ndarray,
    n_documents: int,
) -> np.ndarray:
    """Compute each document's dot product of bucket counts and log ratios.

    Takes the outputs of :func:`iter_count_bit_planes` and :func:`to_signed_bit_planes`.
    """
    sums = np.zeros(n_documents, np.int64)
    for power, (doc_indices, planes) in enumerate(count_planes):
        for ratio_plane, place_value in zip(ratio_planes, place_values):
            sums[doc_indices] += np.bitwise_count(planes & ratio_plane).sum(
                axis=1, dtype=np.int64
            ) * (place_value << power)
    return sums


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))


def _compute_score_cutoff(eligible: DataFrame, percent: int) -> tuple[int, int | None]:
    """Return the sample size and the minimum score in the sample.

    Scores are logarithms of counts in thousandths, so the collected histogram has at most about 100,000 rows.
    """
    histogram = (
        eligible.groupBy("score").count().toArrow().sort_by([("score", "descending")])
    )
    counts = values(histogram, "count")
    sample_size = int(counts.sum()) * percent // 100
    return sample_size, (
        histogram["score"][np.searchsorted(counts.cumsum(), sample_size)].as_py()
        if sample_size
        else None
    )
