"""Vectorised word splitting and n-gram hashing for batches of texts."""

from functools import cached_property

import numpy as np

from matinee.functions.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    owners,
    concat_ranges,
)

_CELL_BYTES = 8


class Words:
    """Word offsets for a batch of UTF-8 texts, split on ASCII whitespace.

    ``data`` holds the concatenated texts, each preceded by a space, and ``text_starts`` the offsets of those
    spaces. ``starts`` and ``lengths`` locate each word in bytes, and ``counts`` is the word count per text.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * _CELL_BYTES]), np.uint8
        )
        is_whitespace = (self.data == ord(" ")) | (
            self.data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self.starts = word_bounds[::2]
        self.lengths = word_bounds[1::2] - word_bounds[::2]
        text_bounds = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], dtype=np.int64)
        )
        self.text_starts = text_bounds[:-1]
        self.counts = np.diff(np.searchsorted(self.starts, text_bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return Spans(self.data, self.starts, self.lengths).hashes()

    def gram_hashes(self, ngram_size: int, ngram_counts: np.ndarray) -> np.ndarray:
        """Return the hashes of the first ``ngram_counts`` word n-grams of each text, as one flat array.

        An n-gram that would run past the end of its text is truncated to the remaining words.
        """
        padded_bounds = lengths_to_offsets(self.counts + ngram_size)
        padded = np.zeros(padded_bounds[-1] + ngram_size, np.uint64)
        padded[concat_ranges(padded_bounds[:-1], self.counts)] = self.hashes
        ngram_hashes = padded[:-ngram_size].copy()
        for shift in range(1, ngram_size):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += padded[shift : shift - ngram_size]
        return mix64(ngram_hashes[concat_ranges(padded_bounds[:-1], ngram_counts)])

    def full_grams(self, ngram_size: int) -> np.ndarray:
        """Return the number of complete word n-grams in each text."""
        return np.maximum(self.counts - ngram_size + 1, 0)


class Spans:
    """Non-empty byte spans, read as 8-byte ``cells``. ``data`` must extend eight bytes past the last span.

    ``owners`` is the span index of each cell, ``places`` is the cell's index within its span, and
    ``first_cells`` is the index of each span's first cell.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self._data = data
        self._starts = starts
        self.sizes = sizes
        n_cells = (sizes + _CELL_BYTES - 1) // _CELL_BYTES
        self.owners = owners(n_cells)
        self.first_cells = lengths_to_offsets(n_cells)[:-1]
        self.places = np.arange(len(self.owners)) - self.first_cells.take(self.owners)
        byte_offsets = self.places * _CELL_BYTES
        self._remaining = (sizes.take(self.owners) - byte_offsets).astype(np.uint64)
        sliding_view = np.ndarray(len(data) - _CELL_BYTES + 1, "<u8", data, strides=1)
        excess_bits = 8 * (_CELL_BYTES - np.minimum(self._remaining, _CELL_BYTES))
        self.cells = (
            sliding_view[starts.take(self.owners) + byte_offsets] << excess_bits
        )

    def take(self, indices: np.ndarray) -> "Spans":
        """Return the spans at the given indices."""
        return Spans(self._data, self._starts[indices], self.sizes[indices])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span."""
        return np.add.reduceat(
            mix64(mix64(self.cells) + self._remaining * GOLDEN_GAMMA), self.first_cells
        )
