"""A run-length BWT index (r-index) over byte strings, with streaming matching statistics.

The index stores the run-length encoded Burrows-Wheeler transform (BWT) and samples the suffix array only at both
ends of each run (Gagie, Navarro and Prezza, 2018). Queries are streamed backwards as in PHONI (Boucher et al.,
2021), vectorized across many chunks (lanes).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from matinee.functions.arrays import lengths_to_offsets, owners, concat_ranges

# Alphabet of the indexed text. Seven symbols pack into one int64.
_END_SYMBOL = np.int16(0)
_SEPARATOR_SYMBOL = 1
_FIRST_BYTE_SYMBOL = 2
_SYMBOL_BITS = 9
_PACKED_SYMBOLS = 7
_SYMBOL_STEPS = np.int64(1) << (_SYMBOL_BITS * np.arange(_PACKED_SYMBOLS))

# Long strings are split into lanes of this many bytes. Each lane's backward scan starts slightly past its end.
_LANE_BYTES = 128


class Strings(NamedTuple):
    """Byte strings concatenated in ``data``; ``edges`` holds their start offsets followed by the final end offset."""

    data: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Strings":
        """Create a view of a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.edges)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in ``data`` to string indices and offsets within those strings."""
        string_indices = np.searchsorted(self.edges, positions, "right") - 1
        return string_indices, positions - self.edges[string_indices]

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return slices of ``data`` as a binary column."""
        # Copy to bytes: Arrow never releases a memoryview passed to it, which would keep every batch in memory.
        data, ends = self.data.tobytes(), starts + lengths
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


class RunLengthIndex:
    """An r-index over one or more strings. Matches never cross string boundaries."""

    def __init__(self, strings: Strings) -> None:
        text = np.append(
            np.insert(
                strings.data.astype(np.int16) + _FIRST_BYTE_SYMBOL,
                strings.edges[1:],
                _SEPARATOR_SYMBOL,
            ),
            _END_SYMBOL,
        )
        self._separators = strings.edges[1:] + np.arange(len(strings.lengths))
        self._packed = _packed(text)
        suffix_array, ranks = _build_suffix_array(self._packed)

        bwt = text[suffix_array - 1]
        is_run_start = np.diff(bwt, prepend=-1) != 0
        run_starts = np.flatnonzero(is_run_start)
        self._symbols = bwt[run_starts]
        self._ends = (
            np.column_stack([run_starts, np.append(run_starts[1:], len(text)) - 1])
            .ravel()
            .astype(np.int32)
        )
        self._samples = suffix_array.take(self._ends).astype(np.int32)
        # The LF mapping shifts all rows of a run by the same offset.
        self._moves = (ranks[self._samples[::2] - 1] - run_starts).astype(np.int32)
        self._head_bits = np.packbits(
            np.append(is_run_start, np.zeros(-len(text) % 64, bool)), bitorder="little"
        ).view("<u8")
        self._runs_before = lengths_to_offsets(
            np.bitwise_count(self._head_bits).astype(np.int64)
        )
        self._by_symbol = np.argsort(self._symbols, kind="stable")
        self._symbol_keys = (
            self._symbols[self._by_symbol].astype(np.int64) * self.runs
            + self._by_symbol
        )

    @property
    def runs(self) -> int:
        """The number of BWT runs, which is small for repetitive input."""
        return len(self._symbols)

    def matching_statistics(
        self, strings: Strings, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest indexed match starting at each byte of ``strings``, capped at ``max_length`` bytes.

        Returns the match lengths and pointers. Use :meth:`places` to convert the pointers to match positions.
        """
        lane_counts = -(-strings.lengths // _LANE_BYTES)
        string_indices = owners(lane_counts)
        starts = (
            strings.edges[string_indices] + concat_ranges(0, lane_counts) * _LANE_BYTES
        )
        ends = np.minimum(
            starts + _LANE_BYTES + max_length - 1, strings.edges[string_indices + 1]
        )
        longest_first = np.argsort(starts - ends)
        starts, sizes = starts[longest_first], (ends - starts)[longest_first]

        lengths, pointers = np.zeros((2, len(strings.data)), np.int32)
        rows, positions, match_lengths = np.zeros((3, len(starts)), np.int64)
        positions += self._samples[0]
        for offset in reversed(range(sizes.max(initial=0))):
            active = slice(np.count_nonzero(sizes > offset))
            cursors = starts[active] + offset
            self._extend(
                rows[active],
                positions[active],
                match_lengths[active],
                strings.data.take(cursors),
                max_length,
            )
            if offset < _LANE_BYTES:
                lengths[cursors], pointers[cursors] = (
                    match_lengths[active],
                    positions[active],
                )
        return np.minimum(lengths, max_length), pointers

    def places(self, pointers: np.ndarray) -> np.ndarray:
        """Convert pointers of non-empty matches to positions in the indexed strings' ``data``."""
        return pointers - np.searchsorted(self._separators, pointers)

    def _extend(
        self,
        rows: np.ndarray,
        positions: np.ndarray,
        match_lengths: np.ndarray,
        next_bytes: np.ndarray,
        max_length: int,
    ) -> None:
        """Extend each lane's match one byte to the left, updating the three lane state arrays in place."""
        symbols = next_bytes.astype(np.int16) + _FIRST_BYTE_SYMBOL
        word_indices = rows >> 6
        rank_in_word = np.bitwise_count(
            self._head_bits.take(word_indices) << (~rows & 63).view(np.uint64)
        )
        runs = self._runs_before.take(word_indices) + rank_in_word - 1
        mismatched = np.flatnonzero(self._symbols.take(runs) != symbols)
        if len(mismatched):
            (
                runs[mismatched],
                rows[mismatched],
                positions[mismatched],
                match_lengths[mismatched],
            ) = self._nearest_run_end(
                runs[mismatched],
                positions[mismatched],
                symbols[mismatched],
                np.minimum(match_lengths[mismatched], max_length),
            )
        rows += self._moves.take(runs)
        positions -= 1
        match_lengths += 1

    def _nearest_run_end(
        self,
        runs: np.ndarray,
        positions: np.ndarray,
        symbols: np.ndarray,
        match_lengths: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the run, row, sample and new match length of the best-matching suffix preceded by each symbol.

        That suffix is at the end of the symbol's previous run or the start of its next run. The match length is -1
        for a symbol that is not in the index.
        """
        insertion_points = np.searchsorted(
            self._symbol_keys, symbols.astype(np.int64) * self.runs + runs
        )
        nearest_runs = self._by_symbol.take(insertion_points + [[-1], [0]], mode="clip")
        boundaries = 2 * nearest_runs + (nearest_runs < runs)
        limits = np.where(
            self._symbols.take(nearest_runs) == symbols, match_lengths, -1
        )
        lcp = self._common_lengths(
            np.tile(positions, 2),
            self._samples.take(boundaries.ravel()),
            limits.ravel(),
        )
        lcp_above, lcp_below = lcp.reshape(2, -1)
        boundary = np.where(lcp_above >= lcp_below, *boundaries)
        return (
            boundary >> 1,
            self._ends.take(boundary),
            self._samples.take(boundary),
            np.maximum(lcp_above, lcp_below),
        )

    def _common_lengths(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at that pair's limit."""
        lcp, offset = (
            _common_prefix_length(self._packed[left], self._packed[right]),
            _PACKED_SYMBOLS,
        )
        active = np.flatnonzero((lcp == offset) & (limits > offset))
        while len(active):
            block_lcp = _common_prefix_length(
                *(
                    self._packed.take(side[active] + offset, mode="clip")
                    for side in (left, right)
                )
            )
            lcp[active] += block_lcp
            offset += _PACKED_SYMBOLS
            active = active[(block_lcp == _PACKED_SYMBOLS) & (limits[active] > offset)]
        return np.minimum(lcp, limits)


def _packed(text: np.ndarray) -> np.ndarray:
    """Pack the symbols starting at each position into an integer that preserves their lexicographic order."""
    padded = np.append(text, np.zeros(_PACKED_SYMBOLS, text.dtype))
    packed = np.zeros(len(text), np.int64)
    for offset in range(_PACKED_SYMBOLS):
        packed <<= _SYMBOL_BITS
        packed |= padded[offset : offset + len(packed)]
    return packed


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _PACKED_SYMBOLS - np.searchsorted(_SYMBOL_STEPS, left ^ right, "right")


def _build_suffix_array(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(packed)
    suffix_array = np.arange(size)
    ranks = np.full(size + 1, -1)
    tied = np.arange(size)
    keys, prefix_length = packed, _PACKED_SYMBOLS
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = sorted_suffixes = suffix_array[tied[order]]
        is_group_start = np.diff(keys[order], prepend=-1) != 0
        ranks[sorted_suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            ranks[suffix_array[tied]] * (size + 1)
            + ranks.take(suffix_array[tied] + prefix_length, mode="clip")
            + 1
        )
        prefix_length *= 2
    return suffix_array, ranks[:-1]
