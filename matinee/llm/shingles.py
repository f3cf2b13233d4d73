"""Word shingle sets and a global rarest-first shingle ordering for prefix filtering."""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import lengths_to_offsets, distinct, owners
from matinee.llm.counters import COUNTERS_PER_SEGMENT, aggregate_counters
from matinee.llm.words import Words

BITMAP_WORDS = 16

_NUM_SEGMENTS = 1024
_NUM_COUNTERS = COUNTERS_PER_SEGMENT * _NUM_SEGMENTS
_MAX_FREQUENCY_LEVEL = 2**16 - 1


def compute_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = Words([text.lower() for text in texts])
    counts = np.maximum(words.full_grams(width), words.counts > 0)
    return list(
        map(
            distinct,
            np.split(
                words.gram_hashes(width, counts).view(np.int64),
                lengths_to_offsets(counts)[1:-1],
            ),
        )
    )


def intersection_sizes(
    shingles: np.ndarray, other_sets: list[np.ndarray]
) -> np.ndarray:
    """Return the size of the intersection of ``shingles`` with each of ``other_sets``. All sets must be non-empty."""
    concatenated = np.concatenate(other_sets)
    is_common = (
        shingles.take(np.searchsorted(shingles, concatenated), mode="clip")
        == concatenated
    )
    return np.add.reduceat(
        is_common, lengths_to_offsets(list(map(len, other_sets)))[:-1], dtype=np.int64
    )


def compute_parity_bitmaps(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build a bitmap of :data:`BITMAP_WORDS` int64s per set; each shingle flips the bit indexed by its hash prefix."""
    n_bits = 64 * BITMAP_WORDS
    bit_positions = (
        owners(list(map(len, shingle_sets))) * n_bits
        + np.concatenate(shingle_sets) // (2**64 // n_bits)
        + n_bits // 2
    )
    word_starts = np.flatnonzero(np.diff(bit_positions >> 6, prepend=-1))
    bitmaps = np.zeros((len(shingle_sets), BITMAP_WORDS), np.int64)
    bitmaps.ravel()[bit_positions[word_starts] >> 6] = np.bitwise_xor.reduceat(
        1 << (bit_positions & 63), word_starts
    )
    return bitmaps


def hamming_distance(left: str, right: str) -> Column:
    """Return the Hamming distance between two bitmap columns, or null if either is null.

    Shared shingles flip the same bits, so this is a lower bound on the size of the sets' symmetric difference
    (Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2017).
    """
    return reduce(
        add,
        (
            F.expr(f"bit_count({left}[{word}] ^ {right}[{word}])")
            for word in range(BITMAP_WORDS)
        ),
    )


class ShingleOrder:
    """Orders shingles by approximate document frequency, estimated with hashed counters, then by hash.

    Prefix filtering is exact under any fixed order. This one keeps boilerplate out of the prefixes and uses
    4 MB regardless of corpus size.
    """

    def __init__(self, corpus: DataFrame, width: int) -> None:
        counts = aggregate_counters(
            corpus,
            lambda texts: np.concatenate(compute_shingle_sets(texts, width))
            % _NUM_COUNTERS,
            _NUM_SEGMENTS,
        )
        levels = np.minimum(counts - counts.min(), _MAX_FREQUENCY_LEVEL).astype(
            np.uint16
        )
        self._levels = corpus.sparkSession.sparkContext.broadcast(levels)
        self._usual_level = int(np.median(levels))

    def prefix(
        self, shingles: np.ndarray, length: int, hot_threshold: int
    ) -> tuple[np.ndarray, int]:
        """Return the ``length`` rarest shingles of a set, and how many of them are not hot keys.

        A shingle is a hot key if its counter is at least ``hot_threshold`` above the median count.
        """
        levels = self._levels.value[shingles % _NUM_COUNTERS]
        prefix_indices = np.argsort(levels, kind="stable")[:length]
        hot_level = min(self._usual_level + hot_threshold, _MAX_FREQUENCY_LEVEL)
        return shingles[prefix_indices], int(
            np.count_nonzero(levels[prefix_indices] < hot_level)
        )
