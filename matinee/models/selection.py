"""Executor-side top-N selection from a chunk of a users-by-movies score matrix."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from matinee.functions import arrays
from matinee.functions.arrays import ArrowBatch

LIST_SCHEMA = "variant int, user_id bigint, top_n int, movie_ids array<bigint>, scores array<double>"

# Maximum number of scores that a task holds at once; small enough to fit in the CPU cache.
SCORES_PER_CHUNK = 2**17

_GROUPS_PER_RANK = 24


def nth_highest_score(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each row's ``n``-th highest score, or negative infinity if there are fewer than ``n`` columns."""
    if n > scores.shape[1]:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, -n, axis=1)[:, -n]


def top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's ``k``-th highest score, using the maxima of column groups."""
    n_groups = _GROUPS_PER_RANK * k
    width = scores.shape[1] // n_groups * n_groups
    return nth_highest_score(
        (
            scores[:, :width].reshape(len(scores), -1, n_groups).max(axis=1)
            if width
            else scores
        ),
        k,
    )


def max_top_n(users: ArrowBatch) -> int:
    """Return the largest ``top_n`` in the batch, with a minimum of 1."""
    return max(int(arrays.values(users, "top_n").max()), 1)


def cells(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices where a sparse mask is true; faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def build_top_n_lists(
    variants: Iterable[int],
    users: ArrowBatch,
    rows: np.ndarray,
    movie_ids: np.ndarray,
    scores: np.ndarray,
    keys: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each user's ``top_n`` candidates by descending key, preserving input order for ties.

    The ``variants`` share the same scores, so each gets a batch with the same lists.
    """
    order = np.lexsort((-keys, rows))
    counts = np.bincount(rows, minlength=users.num_rows)
    top_n = arrays.values(users, "top_n").astype(np.int32)
    lengths = np.clip(top_n, 0, counts)
    top_idx = order[
        arrays.concat_ranges(arrays.lengths_to_offsets(counts)[:-1], lengths)
    ]
    output_columns = {
        "user_id": arrays.values(users, "user_id"),
        "top_n": top_n,
        "movie_ids": arrays.to_list_column(movie_ids[top_idx], lengths),
        "scores": arrays.to_list_column(scores[top_idx], lengths),
    }
    for variant in variants:
        yield pa.record_batch(
            {"variant": np.full(users.num_rows, variant, dtype=np.int32)}
            | output_columns
        )


def seen_indices(
    users: ArrowBatch, movie_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each user's ``seen`` movies in a users-by-movies matrix."""
    columns, offsets = arrays.lookup_id_indices(users, "seen", movie_ids)
    return arrays.owners(np.diff(offsets)), columns
