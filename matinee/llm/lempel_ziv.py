"""Executor-side steps of substring deduplication: split texts into anchored blocks and Lempel-Ziv factorize them."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np

from matinee.functions.arrays import lengths_to_offsets, owners, concat_ranges
from matinee.llm.words import Words

# Only repetitive text keeps the same anchor for many windows. Such runs are split into several blocks.
_MAX_WINDOWS_PER_BLOCK = 256


def split_anchored_blocks(
    words: Words, window: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into blocks so that each window is in exactly one block and identical windows share an anchor.

    A window's anchor is its minimizer: the smallest hash among its word n-grams, where n is a third of the
    window length. Adjacent windows usually share an anchor and are then merged into one block. Returns each
    block's text index and the columns ``anchor``, ``start`` and ``length`` (both in words), and
    ``occurrences``, which is greater than 1 if the block may contain an internal repeat.
    """
    ngram_size = max(window // 3, 1)
    n_windows = words.full_grams(window)
    n_grams = words.full_grams(ngram_size)
    gram_hashes = words.gram_hashes(ngram_size, n_grams)
    first_gram = concat_ranges(lengths_to_offsets(n_grams)[:-1], n_windows)
    anchors = _sliding_minimum(gram_hashes, window - ngram_size + 1)[first_gram]

    window_starts = concat_ranges(0, n_windows)
    window_indices = np.arange(len(anchors))
    is_block_start = (window_starts == 0) | (anchors != np.roll(anchors, 1))
    is_block_start |= (
        window_indices - np.maximum.accumulate(window_indices * is_block_start)
    ) % _MAX_WINDOWS_PER_BLOCK == 0
    block_starts = np.flatnonzero(is_block_start)
    boundaries = np.append(block_starts, len(anchors))
    # If the block continues after its anchor slides out of the window, the anchor must occur again.
    anchor_repeats = (gram_hashes[first_gram] == anchors) & ~np.roll(is_block_start, -1)
    return owners(n_windows)[block_starts], {
        "anchor": anchors[block_starts].view(np.int64),
        "start": window_starts[block_starts],
        "length": np.diff(boundaries) + window - 1,
        "occurrences": 1 + np.diff(lengths_to_offsets(anchor_repeats)[boundaries]),
    }


class ReferenceDictionary:
    """A Lempel-Ziv dictionary that factorizes blocks against each other. Words must be joined by single spaces."""

    def __init__(self, blocks: Sequence[bytes], window: int) -> None:
        self._window = window
        self._copies: dict[bytes, list[int]] = {}
        for block, text in enumerate(blocks):
            self._copies.setdefault(text, []).append(block)
        self._windows: dict[int, list[bytes]] = {}
        self._places: dict[bytes, list[tuple[int, int]]] = {}

    def factors(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(block, offset, length, source_block, source_offset)`` for factors at least one window long."""
        for text, copies in self._copies.items():
            if len(copies) == 1:
                yield from self._parse(copies[0])
            else:
                length = text.count(b" ") + 1
                for block in copies:
                    yield block, 0, length, copies[block == copies[0]], 0

    def distinct_windows(self) -> Iterator[tuple[bytes, int, int]]:
        """Yield each distinct window with the block and offset of its first occurrence."""
        return ((text, *positions[0]) for text, positions in self._index().items())

    def _parse(self, block: int) -> Iterator[tuple[int, int, int, int, int]]:
        index = self._index()
        windows, offset = self._windows[block], 0
        while offset < len(windows):
            matches = [
                (self._common_windows(windows, offset, *position), *position)
                for position in index[windows[offset]]
                if position != (block, offset)
            ]
            if matches:
                n_matched, source_block, source_offset = max(matches)
                yield block, offset, n_matched + self._window - 1, source_block, source_offset
                # A plain greedy parse would resume after the factor and miss repeats across its boundary.
                offset += n_matched
            else:
                offset += 1

    def _common_windows(
        self, windows: list[bytes], offset: int, source_block: int, source_offset: int
    ) -> int:
        n_matched = 0
        for window, source_window in zip(
            windows[offset:], self._windows[source_block][source_offset:]
        ):
            if window != source_window:
                break
            n_matched += 1
        return n_matched

    def _index(self) -> dict[bytes, list[tuple[int, int]]]:
        """Index up to two positions per window, so that every occurrence of a repeated window has a source."""
        if not self._places:
            for text, (block, *_) in self._copies.items():
                word_offsets = list(
                    accumulate((len(word) + 1 for word in text.split()), initial=0)
                )
                self._windows[block] = [
                    text[start : end - 1]
                    for start, end in zip(word_offsets, word_offsets[self._window :])
                ]
                for offset, window in enumerate(self._windows[block]):
                    positions = self._places.setdefault(window, [])
                    if len(positions) < 2:
                        positions.append((block, offset))
        return self._places


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = np.minimum(values[:-step], values[step:])
        covered_width += step
    return values
