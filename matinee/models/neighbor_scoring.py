"""Executor-side scoring for the item-neighbour model, vectorized over batches of users."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from matinee.functions import arrays
from matinee.functions.arrays import ArrowBatch
from matinee.functions.numeric import COMPARISON_SCALE, RatingScale
from matinee.models import selection
from matinee.models.neighbor_weights import NeighborWeights

ESTIMATE_SCHEMA = (
    "user_id bigint, movie_id bigint, estimates array<double>, counts array<double>"
)

# Takes neighbourhood sizes and whether neighbour counts are required. Returns, per size, the weighted sum of
# ratings, the sum of weights and optionally the neighbour count.
SumsFn = Callable[[list[int], bool], np.ndarray]

# Floating-point tolerance between two computations of the same estimate.
_EPSILON = 1e-14
# Maximum number of similarities that a task reads from the neighbour lists at once.
_ENTRIES_PER_CHUNK = 2**18
# Per position of an approximate top-N list: neighbours scored per iteration, and isolated movies used as seeds.
_NEIGHBORS_PER_RANK = 16
_ISOLATED_MOVIES_PER_RANK = 2


class _Histories(NamedTuple):
    """Flattened rating histories, in movie order per user, with each movie's row in the weight matrix."""

    rows: np.ndarray
    ratings: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, users: ArrowBatch, weights: NeighborWeights) -> "_Histories":
        seen, lengths = arrays.flatten_list_column(users, "seen")
        return cls(
            np.searchsorted(weights.sources, seen),
            arrays.flatten_list_column(users, "ratings")[0],
            lengths,
        )


@dataclass(frozen=True)
class NeighborScorer:
    """Scoring kernels over batches of ``user_id, seen, ratings`` and a shard's :class:`NeighborWeights` fields."""

    variants: Sequence[Any]
    mean: float
    scale: RatingScale
    near_best: bool = False

    def estimate_targets(
        self, batches: Iterable[ArrowBatch], shard: tuple
    ) -> Iterator[pa.RecordBatch]:
        """Yield rating estimates for each user's ``targets`` as batches of :data:`ESTIMATE_SCHEMA`."""
        weights = NeighborWeights(*shard)
        for users in batches:
            histories, (targets, target_counts) = _Histories.of(
                users, weights
            ), arrays.flatten_list_column(users, "targets")
            user_idx = arrays.owners(target_counts)
            columns = np.searchsorted(weights.candidates, targets)
            starts = arrays.lengths_to_offsets(histories.lengths)[user_idx]
            lengths = histories.lengths[user_idx]
            for chunk in arrays.split_by_cost(lengths, _ENTRIES_PER_CHUNK):
                rating_idx = arrays.concat_ranges(starts[chunk], lengths[chunk])
                target_idx = arrays.owners(lengths[chunk])
                estimates, counts = np.empty(
                    (2, chunk.stop - chunk.start, len(self.variants))
                )
                for measure in weights.values:
                    similarities = weights.between(
                        measure, histories.rows[rating_idx], columns[chunk][target_idx]
                    )
                    sums_fn = partial(
                        _segment_sums,
                        target_idx,
                        len(estimates),
                        similarities,
                        histories.ratings[rating_idx],
                    )
                    for variants, values, neighbor_counts in self._estimates(
                        measure, lengths[chunk].max(), sums_fn
                    ):
                        estimates[:, variants], counts[:, variants] = (
                            values[:, None],
                            neighbor_counts[:, None],
                        )
                yield pa.record_batch(
                    {
                        "user_id": arrays.values(users, "user_id")[user_idx[chunk]],
                        "movie_id": targets[chunk].astype(np.int64),
                        "estimates": arrays.matrix_to_column(estimates),
                        "counts": arrays.matrix_to_column(counts),
                    }
                )

    def rank_candidates(
        self, batches: Iterable[ArrowBatch], shard: tuple
    ) -> Iterator[pa.RecordBatch]:
        """Yield each user's ``top_n`` unseen candidates in the shard."""
        weights = NeighborWeights(*shard)
        if len(weights.candidates):
            rank_exact = (
                self._rank_stacked if weights.cells is None else self._rank_reached
            )
            for batch in batches:
                yield from (self._rank_near_best if self.near_best else rank_exact)(
                    batch, weights
                )

    def _rank_reached(
        self, batch: ArrowBatch, weights: NeighborWeights
    ) -> Iterator[pa.RecordBatch]:
        """Rank a sparse shard by scoring the neighbours of each user's rated movies.

        All other movies tie, so only those with the lowest ids need to be scored.
        """
        width = len(weights.candidates)
        row_offsets = weights.row_edges()
        degrees = np.diff(row_offsets)
        histories = _Histories.of(batch, weights)
        top_n = np.clip(arrays.values(batch, "top_n"), 1, width)
        costs = (
            np.diff(
                arrays.lengths_to_offsets(degrees[histories.rows])[
                    arrays.lengths_to_offsets(histories.lengths)
                ]
            )
            + top_n
        )
        for chunk in arrays.split_by_cost(costs, _ENTRIES_PER_CHUNK):
            users = batch[chunk]
            rows, ratings, lengths = _Histories.of(users, weights)
            entry_idx = arrays.concat_ranges(row_offsets[rows], degrees[rows])
            rating_idx = arrays.owners(degrees[rows])
            entry_cells = (
                arrays.owners(lengths)[rating_idx] * width
                + weights.cells[entry_idx] % width
            )
            neighbor_cells = arrays.distinct(entry_cells)
            prefix_lengths = np.minimum(
                np.bincount(neighbor_cells // width, minlength=len(lengths))
                + top_n[chunk],
                width,
            )
            scored_cells = arrays.distinct(
                np.append(
                    neighbor_cells,
                    arrays.concat_ranges(
                        np.arange(len(lengths)) * width, prefix_lengths
                    ),
                )
            )
            unseen_idx = np.flatnonzero(~_is_seen(scored_cells, users, weights))
            user_idx, columns = np.divmod(scored_cells[unseen_idx], width)
            sum_by_cell = partial(
                _segment_sums,
                np.searchsorted(scored_cells, entry_cells),
                len(scored_cells),
            )
            for measure, values in weights.values.items():
                sums_fn = partial(sum_by_cell, values[entry_idx], ratings[rating_idx])
                for variants, estimates, _ in self._estimates(
                    measure, lengths.max(), sums_fn
                ):
                    yield from _build_top_n_lists(
                        variants,
                        users,
                        user_idx,
                        weights.candidates[columns],
                        estimates[unseen_idx],
                    )

    def _rank_stacked(
        self, batch: ArrowBatch, weights: NeighborWeights
    ) -> Iterator[pa.RecordBatch]:
        """Rank a dense shard by scoring all of its candidates."""
        width = len(weights.candidates)
        for users in arrays.iter_chunks(
            arrays.sort_by_array_length(batch, "seen"),
            selection.SCORES_PER_CHUNK // width,
        ):
            histories = _Histories.of(users, weights)
            seen_idx = selection.seen_indices(users, weights.candidates)
            for measure, values in weights.values.items():
                sums_fn = partial(
                    _batched_sums,
                    histories,
                    partial(_slice_weights, values.reshape(-1, width)),
                    width,
                )
                for variants, scores, _ in self._estimates(
                    measure, histories.lengths.max(), sums_fn
                ):
                    scores[seen_idx] = -np.inf
                    rows, columns = _select_candidates(
                        scores, selection.max_top_n(users)
                    )
                    yield from _build_top_n_lists(
                        variants,
                        users,
                        rows,
                        weights.candidates[columns],
                        scores[rows, columns],
                    )

    def _rank_near_best(
        self, batch: ArrowBatch, weights: NeighborWeights
    ) -> Iterator[pa.RecordBatch]:
        for top_n, group in arrays.iter_groups(
            arrays.sort_by_array_length(batch, "seen"), "top_n"
        ):
            k = min(max(top_n, 1), len(weights.candidates))
            for users in arrays.iter_chunks(
                group, selection.SCORES_PER_CHUNK // (_NEIGHBORS_PER_RANK * k)
            ):
                for index, variant in enumerate(self.variants):
                    columns, scores, _ = replace(self, variants=[variant]).descend(
                        users, weights, k
                    )
                    valid_idx = np.nonzero(scores > -np.inf)
                    yield from _build_top_n_lists(
                        [index],
                        users,
                        valid_idx[0],
                        weights.candidates[columns[valid_idx]],
                        scores[valid_idx],
                    )

    def descend(
        self, users: ArrowBatch, weights: NeighborWeights, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each user's approximate top-``k`` columns and scores, and the total number of pairs scored.

        Requires a single variant and users sorted by history length. A list's last score is its threshold, and
        only a neighbour of a movie rated above it can improve the list. Each iteration advances through the
        neighbour lists of those movies, most similar first and with a larger quota for higher ratings, until
        the list stops improving. The search is seeded with the most isolated movies: they can fill any list,
        and a movie without neighbours scores best for a user who gives low ratings.
        """
        rows, ratings, lengths = _Histories.of(users, weights)
        neighbors, offsets, isolated = weights.closest[self.variants[0].similarity]
        user_idx = arrays.owners(lengths)
        cursors = offsets[rows]
        n_scored = 0
        top_columns = np.full((len(lengths), k), isolated[0])
        scores = np.full((len(lengths), k), -np.inf)
        thresholds = np.full(len(lengths), -np.inf)
        is_active = np.ones(len(lengths), bool)
        np.maximum.at(thresholds, user_idx, ratings - 1)
        seed_counts = np.minimum(_ISOLATED_MOVIES_PER_RANK * k + lengths, len(isolated))
        while True:
            priority = np.maximum(ratings - thresholds[user_idx] - _EPSILON, 0) ** 3
            priority *= is_active[user_idx] & (cursors < offsets[rows + 1])
            shares = np.divide(
                priority,
                np.bincount(user_idx, priority)[user_idx],
                out=priority,
                where=priority > 0,
            )
            quota = np.minimum(
                np.ceil(_NEIGHBORS_PER_RANK * k * shares).astype(int),
                offsets[rows + 1] - cursors,
            )
            n_neighbors = np.bincount(user_idx, quota, len(lengths)).astype(int)
            if not len(active_idx := np.flatnonzero(n_neighbors + seed_counts)):
                return top_columns, scores, n_scored

            n_neighbors = n_neighbors[active_idx]
            n_seeds = seed_counts[active_idx]
            new_columns = np.repeat(
                top_columns[active_idx, :1], (n_neighbors + n_seeds).max(), axis=1
            )
            new_columns[arrays.owners(n_seeds), arrays.concat_ranges(0, n_seeds)] = (
                isolated[arrays.concat_ranges(0, n_seeds)]
            )
            new_columns[
                arrays.owners(n_neighbors), arrays.concat_ranges(n_seeds, n_neighbors)
            ] = neighbors[arrays.concat_ranges(cursors, quota)]
            top_columns[active_idx], new_scores = self._best_of(
                users.take(active_idx),
                weights,
                np.hstack([top_columns[active_idx], new_columns]),
                k,
            )
            is_active[active_idx] = (new_scores > scores[active_idx] + _EPSILON).any(
                axis=1
            )
            scores[active_idx], thresholds[active_idx] = new_scores, np.maximum(
                new_scores[:, -1], self.scale.low - 1
            )
            cursors = cursors + quota
            seed_counts = 0 * seed_counts
            n_scored = n_scored + (n_neighbors + n_seeds).sum()

    def _best_of(
        self, users: ArrowBatch, weights: NeighborWeights, columns: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate each user's row of ``columns`` and return the top ``k`` unseen ones with their scores."""
        columns = np.sort(columns)
        measure = self.variants[0].similarity
        histories = _Histories.of(users, weights)
        sums_fn = partial(
            _batched_sums,
            histories,
            partial(_gather_weights, weights, measure, columns),
            columns.shape[1],
        )
        ((_, scores, _),) = self._estimates(measure, histories.lengths.max(), sums_fn)
        cells = (
            np.arange(users.num_rows)[:, None] * len(weights.candidates) + columns
        ).ravel()
        scores[
            (
                _is_seen(cells, users, weights) | (np.diff(cells, prepend=-1) == 0)
            ).reshape(scores.shape)
        ] = -np.inf
        order = np.argsort(
            np.arange(columns.shape[1])
            - np.rint(scores * COMPARISON_SCALE) * columns.shape[1]
        )
        return np.take_along_axis(columns, order[:, :k], 1), np.take_along_axis(
            scores, order[:, :k], 1
        )

    def _estimates(
        self, measure: str, max_history: int, sums_fn: SumsFn
    ) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Yield variant indices, clipped estimates and neighbour counts for the variants that use ``measure``.

        Neighbour limits beyond the longest history are equivalent, so such variants are computed once.
        """
        variants_by_limits: dict[tuple[int, int], list[int]] = {}
        for index, variant in enumerate(self.variants):
            if variant.similarity == measure:
                limits = min(variant.neighbors, max_history), min(
                    variant.min_neighbors, max_history + 1
                )
                variants_by_limits.setdefault(limits, []).append(index)
        sizes = sorted({size for size, _ in variants_by_limits})
        sums = sums_fn(
            sizes,
            any(
                1 < min_neighbors <= max_history
                for _, min_neighbors in variants_by_limits
            ),
        )
        for (size, min_neighbors), variants in variants_by_limits.items():
            weighted_sum, total_weight, *optional_counts = sums[sizes.index(size)]
            neighbor_counts = (
                optional_counts[0]
                if optional_counts
                else (total_weight > 0).view(np.uint8)
            )
            with np.errstate(invalid="ignore"):
                estimates = np.where(
                    neighbor_counts >= min_neighbors,
                    weighted_sum / total_weight,
                    self.mean,
                )
            yield variants, np.clip(
                estimates, self.scale.low, self.scale.high, out=estimates
            ), neighbor_counts


def _segment_sums(
    targets: np.ndarray,
    n_targets: int,
    near: np.ndarray,
    ratings: np.ndarray,
    sizes: list[int],
    _: bool,
) -> np.ndarray:
    """Compute neighbourhood sums from sparse entries, which must be in movie order per target.

    ``near`` holds the similarities. Only targets with more neighbours than the smallest size need sorting.
    """
    counts = np.bincount(targets[near > 0], minlength=n_targets)
    sort_idx = np.flatnonzero((counts > sizes[0])[targets] & (near > 0))
    sort_idx = sort_idx[
        np.lexsort((-np.rint(near[sort_idx] * COMPARISON_SCALE), targets[sort_idx]))
    ]
    ranks = np.zeros(len(targets), np.int64)
    ranks[sort_idx] = arrays.concat_ranges(0, counts[counts > sizes[0]])
    sums = np.empty((len(sizes), 3, n_targets))
    for size, result in zip(sizes, sums):
        top_weights = near * (ranks < size)
        result[:2] = [
            np.bincount(targets, summand, n_targets)
            for summand in (top_weights * ratings, top_weights)
        ]
        result[2] = np.minimum(counts, size)
    return sums


def _batched_sums(
    histories: _Histories,
    near_of: Callable,
    width: int,
    sizes: list[int],
    counting: bool,
) -> np.ndarray:
    """Compute neighbourhood sums with matrix products batched by history length.

    Users must be sorted by history length. ``near_of`` returns the similarities for a block of users and columns.
    """
    sums = np.zeros((len(sizes), 2 + counting, len(histories.lengths), width))
    offsets = arrays.lengths_to_offsets(histories.lengths)
    for length, first, count in zip(
        *np.unique(histories.lengths, return_index=True, return_counts=True)
    ):
        user_slice = slice(first, first + count)
        rating_slice = slice(offsets[first], offsets[first + count])
        rows = histories.rows[rating_slice].reshape(count, length)
        ratings = histories.ratings[rating_slice].reshape(count, length)
        summands = np.stack([ratings, np.ones_like(ratings)], axis=1)
        step = max(1, selection.SCORES_PER_CHUNK // max(rows.size, 1))
        for column_slice in (
            slice(start, start + step) for start in range(0, width, step)
        ):
            similarities = near_of(user_slice, rows, column_slice)
            if length > sizes[0]:
                # Break similarity ties in favour of the earlier movie.
                keys = (
                    np.rint(similarities * COMPARISON_SCALE) * length
                    - np.arange(float(length))[:, None]
                )
                sorted_keys = keys.transpose(0, 2, 1).copy()
                sorted_keys.sort()
            for size, result in zip(sizes, sums):
                top_weights = (
                    similarities * (keys >= sorted_keys[:, None, :, -size])
                    if length > size
                    else similarities
                )
                result[:2, user_slice, column_slice] = (
                    summands @ top_weights
                ).transpose(1, 0, 2)
                if counting:
                    result[2, user_slice, column_slice] = (top_weights > 0).sum(
                        axis=1, dtype=np.int32
                    )
    return sums


def _slice_weights(
    matrix: np.ndarray, _: slice, rows: np.ndarray, strip: slice
) -> np.ndarray:
    return matrix[rows, strip]


def _gather_weights(
    weights: NeighborWeights,
    measure: str,
    columns: np.ndarray,
    users: slice,
    rows: np.ndarray,
    strip: slice,
) -> np.ndarray:
    return weights.between(measure, rows[:, :, None], columns[users, None, strip])


def _is_seen(
    cells: np.ndarray, users: ArrowBatch, weights: NeighborWeights
) -> np.ndarray:
    """Return a mask marking the first occurrence of each cell that its user has rated.

    ``cells`` must be sorted flat indices into a users-by-candidates matrix.
    """
    user_idx, columns = selection.seen_indices(users, weights.candidates)
    seen_cells = user_idx * len(weights.candidates) + columns
    positions = np.searchsorted(cells, seen_cells)
    mask = np.zeros(len(cells), bool)
    mask[positions[cells.take(positions, mode="clip") == seen_cells]] = True
    return mask


def _build_top_n_lists(
    variants: list[int],
    users: ArrowBatch,
    rows: np.ndarray,
    movie_ids: np.ndarray,
    scores: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    return selection.build_top_n_lists(
        variants, users, rows, movie_ids, scores, np.rint(scores * COMPARISON_SCALE)
    )


def _select_candidates(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of scores that may be in their row's top ``k``.

    Short histories produce ties across thousands of movies. Earlier columns win ties, so a later column must
    be strictly better than the ``k``-th best score in the leading columns.
    """
    lower_bound = selection.top_k_lower_bound(scores, k) - 1 / COMPARISON_SCALE
    leading_scores = scores[:, : 8 * k]
    mask = (
        scores
        > np.maximum(
            lower_bound, selection.nth_highest_score(leading_scores, k) + _EPSILON
        )[:, None]
    )
    mask[:, : 8 * k] = leading_scores > lower_bound[:, None]
    return selection.cells(mask)
