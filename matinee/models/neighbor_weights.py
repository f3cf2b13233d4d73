"""Weights for one shard of the item-neighbour model: positive similarities between rated movies and candidates."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.functions import arrays

# Approximate speedup of scoring a dense matrix cell over a sparse neighbour list entry.
DENSE_SPEEDUP = 32

_PAIRS_PER_CHUNK = 2**17


class NeighborWeights(NamedTuple):
    """A similarity matrix with a row per movie in ``sources`` and a column per movie in ``candidates``, both sorted.

    Attributes:
        cells: Sorted row-major flat indices of the pairs that have co-raters. None if the matrix is dense,
            in which case ``values`` holds every cell.
        values: The cell values for each similarity measure.
        closest: An optional search index per measure: each row's columns by descending relative similarity,
            the row offsets into that array, and all columns by ascending popularity-weighted similarity
            (most isolated first).
    """

    sources: np.ndarray
    candidates: np.ndarray
    cells: np.ndarray | None
    values: dict[str, np.ndarray]
    closest: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]

    def between(
        self, measure: str, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Look up the similarities at the given rows and columns, returning 0 for missing pairs."""
        flat_idx = rows * len(self.candidates) + columns
        values = self.values[measure]
        if self.cells is None:
            return values.take(flat_idx)
        positions = np.searchsorted(self.cells, flat_idx)
        return values.take(positions, mode="clip") * (
            self.cells.take(positions, mode="clip") == flat_idx
        )

    def row_edges(self) -> np.ndarray:
        """Return CSR-style offsets into ``cells``: the start of each row, followed by the end of the last."""
        return np.searchsorted(
            self.cells, np.arange(len(self.sources) + 1) * len(self.candidates)
        )


def shard_weights(
    pairs: pa.Table, measures: Sequence[str], most_bytes: int, with_closest: bool
) -> tuple:
    """Build the :class:`NeighborWeights` fields from a shard's pairs. Self-pairs identify the candidates."""
    movie_a = pairs["movie_a"]
    movie_b = pairs["movie_b"]
    sources = np.union1d(pc.unique(movie_a), pc.unique(movie_b))
    candidates = np.sort(movie_a.filter(pc.equal(movie_a, movie_b)))
    n_endpoints = sum(
        pc.sum(pc.is_in(ids, pa.array(candidates)), min_count=0).as_py()
        for ids in (movie_a, movie_b)
    )
    n_cells = len(sources) * len(candidates)
    is_dense = (
        n_cells <= DENSE_SPEEDUP * (n_endpoints - len(candidates))
        and 8 * len(measures) * n_cells <= most_bytes
    )
    if is_dense and not with_closest:
        return (
            sources,
            candidates,
            None,
            _build_dense_matrices(pairs, measures, sources, candidates),
            {},
        )

    rows, columns, pair_idx = _entries(pairs, sources, candidates)
    cells = rows * len(candidates) + columns
    order = None if is_dense else np.argsort(cells)
    values, closest = {}, {}
    for measure in measures:
        similarities = np.maximum(arrays.values(pairs, measure), 0)[pair_idx]
        values[measure] = (
            np.bincount(cells, similarities, n_cells)
            if is_dense
            else similarities[order]
        )
        if with_closest:
            popularity = np.bincount(rows, arrays.values(pairs, "co_raters")[pair_idx])[
                rows
            ]
            closest[measure] = _sort_by_relative_similarity(
                rows, columns, similarities, popularity
            )
    return sources, candidates, None if is_dense else cells[order], values, closest


def _entries(
    pairs: pa.Table, sources: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and pair index of each matrix cell populated by ``pairs``."""
    movie_a = pairs["movie_a"]
    movie_b = pairs["movie_b"]
    rows_a, rows_b = (
        np.asarray(pc.index_in(ids, pa.array(sources)), dtype=np.int64)
        for ids in (movie_a, movie_b)
    )
    row_to_column = np.where(
        np.isin(sources, candidates), np.searchsorted(candidates, sources), -1
    )
    a_to_b = np.flatnonzero(row_to_column[rows_b] >= 0)
    b_to_a = np.flatnonzero((row_to_column[rows_a] >= 0) & (rows_a != rows_b))
    rows = np.concatenate([rows_a[a_to_b], rows_b[b_to_a]])
    return (
        rows,
        row_to_column[np.concatenate([rows_b[a_to_b], rows_a[b_to_a]])],
        np.concatenate([a_to_b, b_to_a]),
    )


def _build_dense_matrices(
    pairs: pa.Table,
    measures: Sequence[str],
    sources: np.ndarray,
    candidates: np.ndarray,
) -> dict[str, np.ndarray]:
    """Build a dense matrix for each measure, processing pairs in chunks to limit peak memory."""
    matrices = {
        measure: np.zeros(len(sources) * len(candidates)) for measure in measures
    }
    for chunk in arrays.iter_chunks(pairs, _PAIRS_PER_CHUNK):
        rows, columns, pair_idx = _entries(chunk, sources, candidates)
        for measure, matrix in matrices.items():
            matrix[rows * len(candidates) + columns] = np.maximum(
                arrays.values(chunk, measure), 0
            )[pair_idx]
    return matrices


def _sort_by_relative_similarity(
    rows: np.ndarray,
    columns: np.ndarray,
    similarities: np.ndarray,
    popularity: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the :attr:`NeighborWeights.closest` search index for one measure.

    An estimate is a weighted mean, so each similarity is normalized by its candidate's popularity-weighted total.
    """
    column_totals = np.bincount(columns, similarities * popularity)
    relative_similarities = (
        similarities / np.maximum(column_totals[columns], np.finfo(float).tiny)
    ).astype(np.float32)
    # The high bits of a positive float increase with its value, so the whole sort key can be packed into one integer.
    similarity_keys = (
        np.int32(2**31 - 1) - relative_similarities.view(np.int32)
    ).astype(np.int64) >> 15
    width = columns.max(initial=0) + 1
    sorted_columns = np.sort((rows << 16 | similarity_keys) * width + columns) % width
    most_isolated = np.argsort(column_totals.astype(np.float32), kind="stable")
    return (
        sorted_columns.astype(np.int32),
        arrays.lengths_to_offsets(np.bincount(rows)),
        most_isolated,
    )
