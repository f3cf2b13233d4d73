"""A vectorized cache for the encodings of text spans."""

from collections.abc import Callable

import numpy as np

from matinee.functions.arrays import lengths_to_offsets, concat_ranges
from matinee.llm.words import Spans

_POOL_BYTES_PER_SLOT = 8
_ENTRY_DTYPE = np.dtype(
    [
        ("size", np.int32),
        ("first_cell", np.int32),
        ("start", np.int32),
        ("length", np.int32),
    ]
)


class SpanCache:
    """A direct-mapped cache from text spans to numeric sequences, with ``2 ** slot_bits`` slots at 32 bytes each.

    Each span hashes to one slot and evicts any previous entry. Hits are verified by comparing the bytes. Keys and
    values are stored contiguously in two pools, and the cache is cleared when either is full. Lookups cost a
    fraction of those in a large ``dict``.
    """

    def __init__(self, dtype: np.dtype | str, slot_bits: int = 22) -> None:
        self._entries = np.zeros(2**slot_bits, _ENTRY_DTYPE)
        self._slot_bits = slot_bits
        self._pieces, self._runs = (
            _ArrayPool(pool_dtype, _POOL_BYTES_PER_SLOT << slot_bits)
            for pool_dtype in (np.uint64, dtype)
        )

    def runs(
        self, spans: Spans, compute: Callable[[np.ndarray], list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings of all spans, and their lengths.

        ``compute`` receives the indices of the deduplicated cache misses and returns their encodings as bytes.
        """
        if self._pieces.is_full or self._runs.is_full:
            self._entries["size"] = self._pieces.used = self._runs.used = 0
        slots = (spans.hashes() >> (64 - self._slot_bits)).astype(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(self._differ(entries, spans))
        while len(misses):
            unique_slots, first_indices, inverse = np.unique(
                slots[misses], return_index=True, return_inverse=True
            )
            self._entries[unique_slots] = new_entries = self._store(
                spans.take(misses[first_indices]), compute(misses[first_indices])
            )
            entries[misses] = new_entries[inverse]
            misses = misses[self._differ(new_entries[inverse], spans.take(misses))]
        lengths = entries["length"].astype(np.int64)
        return (
            self._runs.numbers.take(concat_ranges(entries["start"], lengths)),
            lengths,
        )

    def _differ(self, entries: np.ndarray, spans: Spans) -> np.ndarray:
        cached_cells = self._pieces.numbers.take(
            entries["first_cell"].take(spans.owners) + spans.places, mode="clip"
        )
        is_mismatch = entries["size"] != spans.sizes
        is_mismatch[spans.owners[cached_cells != spans.cells]] = True
        return is_mismatch

    def _store(self, spans: Spans, encodings: list[bytes]) -> np.ndarray:
        entries = np.empty(len(encodings), _ENTRY_DTYPE)
        values = np.frombuffer(b"".join(encodings), self._runs.numbers.dtype)
        entries["size"], entries["length"] = (
            spans.sizes,
            np.fromiter(map(len, encodings), np.int64) // values.itemsize,
        )
        entries["first_cell"] = self._pieces.append(spans.cells) + spans.first_cells
        entries["start"] = (
            self._runs.append(values) + lengths_to_offsets(entries["length"])[:-1]
        )
        return entries


class _ArrayPool:
    def __init__(self, dtype: np.dtype | str, size_bytes: int) -> None:
        self._room = size_bytes // np.dtype(dtype).itemsize
        self.numbers = np.zeros(self._room, dtype)
        self.used = 0

    @property
    def is_full(self) -> bool:
        return self.used > 0.9 * self._room

    def append(self, values: np.ndarray) -> int:
        """Append values, resizing the buffer if needed, and return their start offset."""
        start, self.used = self.used, self.used + len(values)
        if self.used > len(self.numbers):
            self.numbers = np.resize(self.numbers, self.used)
        self.numbers[start : self.used] = values
        return start
