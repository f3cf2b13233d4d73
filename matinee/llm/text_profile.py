"""Hashed byte and word n-gram profiles of trusted texts, used to score the n-gram rarity of other texts.

Scoring a text against its own n-grams would leak, making trusted texts look better than equally good ones.
Each text is therefore assigned to a fold by content hash and scored against the trusted texts in the other folds.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from matinee.functions.arrays import lengths_to_offsets
from matinee.llm.counters import COUNTERS_PER_SEGMENT, aggregate_counters
from matinee.llm.words import Words

NGRAM_TYPES = ("byte_trigrams", "words", "word_pairs")

_NUM_FOLDS = 4
_BUCKET_BITS = 17
PROFILE_CELLS = _NUM_FOLDS * len(NGRAM_TYPES) * 2**_BUCKET_BITS

_MAX_RARITY = 255
# Fibonacci hashing: the odd number closest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


def build_trusted_profile(trusted_df: DataFrame) -> np.ndarray:
    """Build a profile of the non-null ``text`` column with :func:`profile_from_counts`; always 1.5 MB in size."""
    return profile_from_counts(
        aggregate_counters(
            trusted_df, gram_cells, PROFILE_CELLS // COUNTERS_PER_SEGMENT
        )
    )


def profile_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert the trusted texts' counts for each cell (see :func:`gram_cells`) into rarity scores.

    An n-gram absent from the other folds gets the maximum rarity. It gets half the maximum if its bucket count
    equals the average bucket count, which rare n-grams reach through hash collisions alone.
    """
    counts = counts.reshape(_NUM_FOLDS, len(NGRAM_TYPES), -1)
    out_of_fold_counts = counts.sum(axis=0) - counts
    mean_count = np.maximum(
        out_of_fold_counts.mean(axis=2, keepdims=True), 1 / _MAX_RARITY
    )
    return (
        np.rint(_MAX_RARITY * mean_count / (mean_count + out_of_fold_counts))
        .astype(np.uint8)
        .ravel()
    )


def gram_cells(texts: list[bytes]) -> np.ndarray:
    """Return the flat profile index, by fold, n-gram type and bucket, of every n-gram in the UTF-8 texts."""
    return np.concatenate(
        [cells for cells, _ in _cells_by_ngram_type(texts, Words(texts))]
    )


def compute_rarity_scores(
    texts: list[bytes], words: Words, profile: np.ndarray
) -> list[np.ndarray]:
    """Return each text's mean rarity in [0, 1] for each of :data:`NGRAM_TYPES`; a text with no words scores 1."""
    scores = []
    for cells, counts in _cells_by_ngram_type(texts, words):
        totals = np.add.reduceat(
            np.append(profile.take(cells), np.uint8(0)),
            lengths_to_offsets(counts)[:-1],
            dtype=np.int64,
        )
        scores.append(
            np.where(
                words.counts > 0, totals / (_MAX_RARITY * np.maximum(counts, 1)), 1.0
            )
        )
    return scores


def _cells_by_ngram_type(
    texts: list[bytes], words: Words
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the concatenated cells and per-text counts for each n-gram type. A one-word text counts as one bigram."""
    folds = np.array(
        [xxhash.xxh3_64_intdigest(text) % _NUM_FOLDS for text in texts], np.uint32
    )
    text_lengths = np.array([len(text) for text in texts], np.int64)
    # Each text has one trigram centred on each byte. Drop the one after those, which crosses into the next text.
    trigrams = np.ndarray(
        len(texts) + text_lengths.sum(), "<u4", words.data, strides=1
    ) & np.uint32(0xFFFFFF)
    trigrams = np.delete(trigrams, words.text_starts + text_lengths) * _HASH_MULTIPLIER
    n_bigrams = np.maximum(words.full_grams(2), words.counts > 0)
    buckets_by_type = [
        (trigrams >> np.uint32(32 - _BUCKET_BITS), text_lengths),
        (
            (words.hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint32),
            words.counts,
        ),
        (
            (words.gram_hashes(2, n_bigrams) >> np.uint64(64 - _BUCKET_BITS)).astype(
                np.uint32
            ),
            n_bigrams,
        ),
    ]
    return [
        (
            buckets
            + np.repeat(
                (folds * len(NGRAM_TYPES) + type_index) << _BUCKET_BITS, counts
            ),
            counts,
        )
        for type_index, (buckets, counts) in enumerate(buckets_by_type)
    ]
