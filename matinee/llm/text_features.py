"""Text quality features that measure how closely a text resembles prose and the trusted corpus."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from matinee.functions.arrays import lengths_to_offsets, matrix_to_column, owners
from matinee.llm.tasks import as_bytes, slice_by_bytes
from matinee.llm.text_profile import NGRAM_TYPES, compute_rarity_scores
from matinee.llm.words import Words

# Each feature is scaled to [0, 4] by piecewise linear interpolation over five knots.
_SHAPE_KNOTS = {
    "n_words": (0, 10, 40, 150, 1000),
    "bytes_per_word": (1, 3.5, 5.5, 8, 16),
    "capitals_per_byte": (0, 0.05, 0.2, 0.4, 0.8),
    "digits_per_byte": (0, 0.05, 0.2, 0.4, 0.8),
    "symbols_per_word": (0, 0.05, 0.2, 0.5, 2),
    "share_of_short_words": (0, 0.1, 0.2, 0.5, 1),
    "share_before_punctuation": (0, 0.03, 0.1, 0.3, 1),
    "strange_word_pairs": (0, 0.4, 0.6, 0.8, 1),
}
_REPETITION_KNOTS = {
    "share_of_doubled_words": (0, 0.05, 0.2, 0.5, 1),
    "share_of_repeated_trigrams": (0, 0.1, 0.35, 0.7, 1),
}
_VOCABULARY_KNOTS = {
    "strange_byte_trigrams": (0, 0.05, 0.15, 0.35, 0.8),
    "strange_words": (0, 0.3, 0.5, 0.7, 1),
}
FEATURE_KNOTS = _SHAPE_KNOTS | _REPETITION_KNOTS | _VOCABULARY_KNOTS
NUM_INTERVALS = 4

FEATURE_VIEWS = {
    "form": (*_SHAPE_KNOTS, *_REPETITION_KNOTS),
    "wording": (*_REPETITION_KNOTS, *_VOCABULARY_KNOTS),
}

_PUNCTUATION = b".,;:?"
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
_TEXT_BITS = 20


def text_features(text: Column, profile: Broadcast) -> Column:
    """Compute the features in :data:`FEATURE_KNOTS` over the full text as an array; null is treated as empty."""

    @F.arrow_udf("array<double>")
    def compute_features(column: pa.Array) -> pa.Array:
        matrices = [
            compute_feature_matrix(as_bytes(column[row_slice]), profile.value)
            for row_slice in slice_by_bytes(column)
        ]
        return matrix_to_column(np.vstack(matrices))

    return compute_features(F.coalesce(text.cast("string"), F.lit("")))


def compute_feature_matrix(texts: list[bytes], profile: np.ndarray) -> np.ndarray:
    """Return one row of features per UTF-8 text, given the n-gram profile of the trusted texts."""
    words = Words(texts)
    word_offsets = lengths_to_offsets(words.counts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[word_offsets])

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(mask)
        return np.diff(
            np.searchsorted(positions, words.text_starts), append=len(positions)
        )

    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(sum_per_text(words.lengths), 1)
    is_symbol = _byte_mask(words.data, _SYMBOLS)
    hashes = words.hashes
    text_indices = owners(words.counts)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    raw_features = {
        "n_words": words.counts,
        "bytes_per_word": n_bytes / n_words,
        "capitals_per_byte": count_bytes_per_text(words.data - np.uint8(ord("A")) < 26)
        / n_bytes,
        "digits_per_byte": count_bytes_per_text(words.data - np.uint8(ord("0")) < 10)
        / n_bytes,
        "symbols_per_word": count_bytes_per_text(is_symbol) / n_words,
        "share_of_short_words": sum_per_text(
            (words.lengths <= 3) & ~is_symbol[words.starts]
        )
        / n_words,
        "share_before_punctuation": sum_per_text(
            _byte_mask(words.data[words.starts + words.lengths - 1], _PUNCTUATION)
        )
        / n_words,
        "share_of_doubled_words": sum_per_text(repeats_previous) / n_words,
        "share_of_repeated_trigrams": _count_repeated_ngrams(words, 3) / n_words,
    }
    raw_features |= {
        f"strange_{ngram_type}": scores
        for ngram_type, scores in zip(
            NGRAM_TYPES, compute_rarity_scores(texts, words, profile)
        )
    }
    return np.column_stack(
        [
            np.interp(raw_features[name], knots, range(NUM_INTERVALS + 1))
            for name, knots in FEATURE_KNOTS.items()
        ]
    )


def _byte_mask(data: np.ndarray, charset: bytes) -> np.ndarray:
    lookup_table = bytes(byte in charset for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def _count_repeated_ngrams(words: Words, ngram_size: int) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    counts = words.full_grams(ngram_size)
    packed_keys = (
        owners(counts).astype(np.uint64) << (64 - _TEXT_BITS)
        | words.gram_hashes(ngram_size, counts) >> _TEXT_BITS
    )
    packed_keys.sort()
    duplicates = packed_keys[1:][packed_keys[1:] == packed_keys[:-1]]
    return np.bincount(
        (duplicates >> (64 - _TEXT_BITS)).astype(np.int64), minlength=len(counts)
    )
