"""Per-block training of the feature-hybrid model: Adagrad on summed gradients, with one of three losses.

'logistic' raises the score of every example. 'bpr' (Rendle et al., 2009) raises it above the score of a sampled
negative, a random movie that the user has not rated. 'warp' (Weston et al., 2011) samples until a negative
violates the margin, and weights the gradient more heavily the fewer samples that takes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from matinee.functions import arrays
from matinee.functions.numeric import EPSILON
from matinee.models.negatives import (
    Profiles,
    RatedMovies,
    sampling_offsets,
    sample_movie_indices,
    hash_examples,
)
from matinee.models.training import UserBlock
from matinee.validation import require_at_least, require_choice, require_positive

LOSSES = ("warp", "bpr", "logistic")

_EPOCHS_PER_ROUND = 5
_WARP_MARGIN = 1.0
# Movies sampled per example by 'bpr'. If the user has rated all of them, the example is skipped for that epoch.
_BPR_DRAWS = 3
# Per-batch limits on the number of users and on the cells of the user-by-feature matrix.
_BATCH_USERS = 1024
_MAX_BATCH_CELLS = 2**21


@dataclass(frozen=True)
class HybridSettings:
    """Hyperparameters of the feature-hybrid model.

    Attributes:
        muted_feature: Name of a feature to ablate by treating it as 0 everywhere.
        warp_draws: Maximum number of movies that 'warp' samples per example and epoch. If none violates the
            margin, the example already ranks high enough and is skipped until the next epoch.
    """

    components: int = 30
    epochs: int = 32
    learning_rate: float = 0.001
    loss: str = "logistic"
    seed: int = 42
    muted_feature: str | None = None
    warp_draws: int = 10

    def __post_init__(self) -> None:
        require_at_least(
            1,
            components=self.components,
            epochs=self.epochs,
            warp_draws=self.warp_draws,
        )
        require_at_least(0, seed=self.seed)
        require_positive(learning_rate=self.learning_rate)
        require_choice("loss", self.loss, LOSSES)

    @property
    def width(self) -> int:
        """The number of parameters per user and per feature."""
        return self.components + 1

    @property
    def draws(self) -> int:
        """The maximum number of movies sampled per example in one step."""
        return {"logistic": 0, "bpr": _BPR_DRAWS, "warp": self.warp_draws}[self.loss]

    def all_draw_offsets(self) -> np.ndarray:
        """Return the :func:`sampling_offsets` of all training steps. Feature updates use the next epoch's offsets."""
        return np.concatenate(
            [
                sampling_offsets(self.seed, epoch, self.draws)
                for epoch in range(self.epochs + 1)
            ]
        )


class _SparseFeatures(NamedTuple):
    """The non-zero features of (user, movie) pairs, stored as flat indices into a user-by-feature matrix."""

    pair_count: int
    pairs: np.ndarray
    cells: np.ndarray
    values: np.ndarray

    def scores(self, affinity: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.pairs, affinity.take(self.cells) * self.values, self.pair_count
        )

    def sums(self, score_grads: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
        """Sum the pairs' gradients, squared gradients and curvature estimates per user and feature."""
        grads = score_grads.take(self.pairs) * self.values
        summands = grads, grads * grads, grads * self.values
        sums = [
            np.bincount(self.cells, summand, shape[0] * shape[1])
            for summand in summands
        ]
        return np.array(sums, np.float64).reshape(3, *shape)


class _UserBatch(NamedTuple):
    """A contiguous range of users and their examples; ``owners`` is each example's user index within the batch."""

    users: slice
    examples: slice
    owners: np.ndarray
    positives: _SparseFeatures


class HybridBlock(UserBlock):
    """Training examples and model state for one block of users.

    Input rows are examples (``user_id, movie_id, rating, profile``) and the lookup rows added by
    :mod:`matinee.models.negatives`. Feature profiles are either broadcast or included in those rows.
    """

    epochs_per_round = _EPOCHS_PER_ROUND
    summary_columns = ("score_sum", "rating_sum", "square_sum", "product_sum")
    run_state = ("users", "shared", "user_squares", "shared_squares")

    def __init__(self, rows: pa.Table) -> None:
        is_example = pc.field("rating").is_valid()
        has_user = pc.field("user_id").is_valid()
        examples = rows.filter(is_example).sort_by(
            [("user_id", "ascending"), ("movie_id", "ascending")]
        )
        self.user_ids, self.lengths = np.unique(examples["user_id"], return_counts=True)
        self.coded = {
            name: _dictionary_encode(examples[name])
            for name in ("movie_id", "profile", "rating")
        }
        self.split_histories = rows.filter(has_user & ~is_example)
        self.own_profiles = rows.filter(~has_user)

    @staticmethod
    def sum_bytes(settings: HybridSettings) -> int:
        return 8 * (2 * settings.width + 2)

    @staticmethod
    def user_bytes(settings: HybridSettings) -> int:
        return 8 * settings.width

    def prepare(self, shared_inputs: tuple[Broadcast | None, int]) -> None:
        profiles_bc, self.movie_count = shared_inputs
        self.catalog = (
            Profiles.of(self.own_profiles)
            if profiles_bc is None
            else Profiles(*profiles_bc.value)
        )
        self.keys = self.catalog.keys
        profiles, codes = self.coded["profile"]
        self.profiles = np.searchsorted(self.catalog.ids, profiles).take(codes)
        self.ratings = np.take(*self.coded["rating"])
        self._derived = {}

    @property
    def batches(self) -> list[_UserBatch]:
        """The block's users, split into contiguous batches."""
        return self._once("batches", lambda: list(self._batches()))

    def start(self, settings: HybridSettings) -> None:
        self.users, self.shared = _init_parameters(
            self.user_ids, settings, 0
        ), _init_parameters(self.keys, settings, 1)
        self.user_squares, self.shared_squares = np.ones_like(self.users), np.ones_like(
            self.shared
        )
        self.shared[self.catalog.names == settings.muted_feature] = 0

    def user_sums(self, settings: HybridSettings, epoch: int) -> np.ndarray:
        sums = np.empty((len(self.users), 2 * settings.width + 2))
        factors = self.shared[:, 1:].astype(np.float64)
        for batch in self.batches:
            per_feature, bias_grads = self._gradients(batch, settings, epoch)
            bias_sums = np.array(
                [
                    np.bincount(batch.owners, x)
                    for x in (bias_grads, bias_grads**2, bias_grads)
                ]
            )
            sums[batch.users] = _stack_gradient_sums(bias_sums, per_feature, factors)
        return sums

    def step_users(
        self, settings: HybridSettings, user_idx: np.ndarray | slice, totals: np.ndarray
    ) -> None:
        step, self.user_squares[user_idx] = _adagrad_step(
            self.user_squares[user_idx], totals, settings
        )
        self.users[user_idx] += step

    def shared_sums(self, settings: HybridSettings, epochs: range) -> np.ndarray:
        sums = np.zeros((len(self.keys), 2 * settings.width + 2))
        for batch in self.batches:
            per_user = self._gradients(batch, settings, epochs.stop)[0].transpose(
                0, 2, 1
            )
            sums += _stack_gradient_sums(
                per_user.sum(axis=2),
                per_user,
                self.users[batch.users, 1:].astype(np.float64),
            )
        return len(epochs) * sums

    def step_shared(self, settings: HybridSettings, totals: np.ndarray) -> None:
        step, self.shared_squares = _adagrad_step(self.shared_squares, totals, settings)
        self.shared += step * (self.catalog.names != settings.muted_feature)[:, None]

    def summarize(self) -> dict[str, np.ndarray]:
        scores = np.empty(len(self.ratings))
        for batch in self.batches:
            biases = self.users[batch.users, 0][batch.owners]
            scores[batch.examples] = (
                batch.positives.scores(self._affinity(batch)) + biases
            )
        summands = scores, self.ratings, scores * scores, scores * self.ratings
        totals = (
            np.bincount(arrays.owners(self.lengths), summand).astype(np.float64)
            for summand in summands
        )
        return dict(zip(self.summary_columns, totals))

    def _once(self, name: str, compute: Callable[[], Any]) -> Any:
        """Lazily compute and cache a value once per pass. All training runs (copies of this block) share the cache."""
        if name not in self._derived:
            self._derived[name] = compute()
        return self._derived[name]

    def _example_keys(self) -> np.ndarray:
        pairs = {
            "user_id": np.repeat(self.user_ids, self.lengths),
            "movie_id": np.take(*self.coded["movie_id"]),
        }
        return hash_examples(pa.table(pairs))

    def _batches(self) -> Iterator[_UserBatch]:
        batch_size = max(
            1, min(_BATCH_USERS, _MAX_BATCH_CELLS // max(len(self.keys), 1))
        )
        offsets = arrays.lengths_to_offsets(self.lengths)
        for start in range(0, len(self.lengths), batch_size):
            user_slice = slice(start, start + batch_size)
            user_idx = arrays.owners(self.lengths[user_slice])
            example_slice = slice(offsets[start], offsets[start] + len(user_idx))
            yield _UserBatch(
                user_slice,
                example_slice,
                user_idx,
                self._terms(user_idx, self.profiles[example_slice]),
            )

    def _rated_movies(self) -> RatedMovies:
        """Build the rated-movie lookup from the block's examples, using fetched rows for users split across blocks."""
        user_idx = arrays.owners(self.lengths)
        split_rows = self.split_histories
        is_unsplit = ~self.is_split[user_idx]
        user_idx = user_idx[is_unsplit]
        profiles = self.profiles[is_unsplit]
        movie_counts = np.ones(is_unsplit.sum(), np.int64)
        if split_rows.num_rows:
            user_idx = np.append(
                user_idx,
                np.searchsorted(self.user_ids, arrays.values(split_rows, "user_id")),
            )
            profiles = np.append(
                profiles,
                np.searchsorted(self.catalog.ids, arrays.values(split_rows, "profile")),
            )
            movie_counts = np.append(movie_counts, arrays.values(split_rows, "movies"))
        return RatedMovies(self.catalog, user_idx, profiles, movie_counts)

    def _terms(self, user_idx: np.ndarray, profiles: np.ndarray) -> _SparseFeatures:
        catalog = self.catalog
        counts = catalog.feature_counts.take(profiles)
        pair_idx = arrays.owners(counts)
        entry_idx = (catalog.feature_ends.take(profiles) - counts.cumsum()).take(
            pair_idx
        ) + np.arange(len(pair_idx))
        cell_idx = (user_idx * len(self.keys)).take(pair_idx) + catalog.features.take(
            entry_idx
        )
        return _SparseFeatures(
            len(profiles), pair_idx, cell_idx, catalog.values.take(entry_idx)
        )

    def _affinity(self, batch: _UserBatch) -> np.ndarray:
        """Return the user-by-feature matrix of score contributions per unit of feature weight."""
        return (
            self.users[batch.users, 1:].astype(np.float64) @ self.shared[:, 1:].T
            + self.shared[:, 0]
        )

    def _gradients(
        self, batch: _UserBatch, settings: HybridSettings, epoch: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's :meth:`_SparseFeatures.sums` for the loss, and each example's user-bias gradient."""
        affinity = self._affinity(batch)
        weights = self.ratings[batch.examples]
        scores = batch.positives.scores(affinity)
        if settings.loss == "logistic":
            grads = weights * _sigmoid(
                -scores - self.users[batch.users, 0][batch.owners]
            )
            return batch.positives.sums(grads, affinity.shape), grads
        negatives, grads = self._contrast(batch, affinity, scores, settings, epoch)
        pos_sums, neg_sums = (
            terms.sums(weights * grads, affinity.shape)
            for terms in (batch.positives, negatives)
        )
        neg_sums[0] *= -1
        # The user bias cancels out in a pairwise score difference, so its gradient is zero.
        return pos_sums + neg_sums, np.zeros_like(grads)

    def _contrast(
        self,
        batch: _UserBatch,
        affinity: np.ndarray,
        scores: np.ndarray,
        settings: HybridSettings,
        epoch: int,
    ) -> tuple[_SparseFeatures, np.ndarray]:
        """Sample a negative for each example and return its features and the pairwise loss's gradient magnitude."""
        user_idx = batch.owners
        is_warp = settings.loss == "warp"
        keys = self._once("keys", self._example_keys)[batch.examples]
        rated = self._once("rated", self._rated_movies)
        negatives = self.profiles[batch.examples].copy()
        grads = np.zeros(len(keys))
        pending = np.arange(len(keys))
        for attempt, offset in enumerate(
            sampling_offsets(settings.seed, epoch, settings.draws), start=1
        ):
            movie_idx = sample_movie_indices(keys[pending], offset, self.movie_count)
            sampled, is_accepted = rated.look_up(
                user_idx[pending] + batch.users.start, movie_idx
            )
            if is_warp:
                is_accepted &= (
                    self._terms(user_idx[pending], sampled).scores(affinity)
                    > scores[pending] - _WARP_MARGIN
                )
            negatives[pending[is_accepted]] = sampled[is_accepted]
            grads[pending[is_accepted]] = (
                np.log1p((self.movie_count - 1) // attempt) if is_warp else 1
            )
            if not len(pending := pending[~is_accepted]):
                break
        terms = self._terms(user_idx, negatives)
        return terms, (
            grads if is_warp else grads * _sigmoid(terms.scores(affinity) - scores)
        )


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each row's code, using the smallest dtype because every pass transfers them."""
    encoded = column.combine_chunks().dictionary_encode()
    return np.asarray(encoded.dictionary), np.asarray(encoded.indices).astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def _init_parameters(
    ids: np.ndarray, settings: HybridSettings, stream: int
) -> np.ndarray:
    parameters = arrays.deterministic_noise(
        ids, settings.width, settings.seed, stream
    ) / (2 * settings.components)
    parameters[:, 0] = 0
    return parameters.astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _stack_gradient_sums(
    bias_sums: np.ndarray, cell_sums: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Stack the gradients and squared gradients of bias and factors, then the bias and total factor curvature.

    ``bias_sums`` holds those three sums for the bias, and ``cell_sums`` holds them per (user, feature) cell.
    ``factors`` belongs to the side held fixed: features when updating users, and vice versa.
    """
    squared_factors = factors * factors
    factor_sums = (
        cell_sums[0] @ factors,
        cell_sums[1] @ squared_factors,
        cell_sums[2] @ squared_factors.sum(axis=1),
    )
    return np.column_stack(
        [part for pair in zip(bias_sums, factor_sums) for part in pair]
    )


def _adagrad_step(
    accumulator: np.ndarray, totals: np.ndarray, settings: HybridSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Adagrad step for :func:`_stack_gradient_sums` totals, and the updated squared-gradient accumulator.

    With sequential updates, each example's step would reduce the next one's gradient. The summed step is damped
    to the same effect, so that a feature with millions of examples does not overshoot.
    """
    grads, squared_grads, curvature = np.split(
        totals.astype(np.float32), [settings.width, 2 * settings.width], axis=1
    )
    accumulator = accumulator + squared_grads
    step = settings.learning_rate / np.sqrt(accumulator)
    decay_rate = (
        np.column_stack([step[:, 0], step[:, 1:].max(axis=1)]).astype(np.float64)
        * curvature
        + EPSILON
    )
    damping = (-np.expm1(-decay_rate) / decay_rate).astype(np.float32)
    step *= grads
    step[:, :1] *= damping[:, :1]
    step[:, 1:] *= damping[:, 1:]
    return step, accumulator
