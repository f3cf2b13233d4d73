"""Biased matrix factorisation (Koren, Bell and Volinsky, 2009)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.numeric import EPSILON, PREDICTED_RATING_SCALE, RatingScale
from matinee.models.base import Recommender
from matinee.models.cold_start import COVERAGE_STRATEGY
from matinee.models.latent import LatentSpace
from matinee.models.layout import BlockLayout
from matinee.models.training import TrainingSet, UserBlock, fit_blocks
from matinee.operators.ratings import RatingSet
from matinee.validation import require_at_least, require_positive

_RATINGS_PER_BLOCK = 250_000
_INIT_SCALE = 0.1
# Number of parameters gathered per chunk; small enough to fit in the CPU cache.
_WORKING_SET = 2**16


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters of the matrix-factorisation model. Learning rate and regularisation apply per rating."""

    factors: int = 20
    epochs: int = 10
    learning_rate: float = 0.002
    regularization: float = 0.02
    seed: int = 42

    def __post_init__(self) -> None:
        require_at_least(1, factors=self.factors, epochs=self.epochs)
        require_at_least(0, regularization=self.regularization, seed=self.seed)
        require_positive(learning_rate=self.learning_rate)

    @property
    def width(self) -> int:
        """The number of parameters per user and per movie."""
        return self.factors + 1


class FactorModel(Recommender):
    """Predicts a rating as the global mean, plus user and movie biases, plus the dot product of their factors.

    All rated movies are recommendation candidates.
    """

    fallback_strategy = COVERAGE_STRATEGY

    def __init__(
        self,
        ratings: RatingSet,
        variants: Sequence[FactorSettings] = (FactorSettings(),),
        scale: RatingScale = PREDICTED_RATING_SCALE,
        training: TrainingSet | None = None,
    ) -> None:
        self.ratings = ratings
        self.variants = tuple(variants)
        fit_result = fit_blocks(training or _build_training_set(ratings), self.variants)
        self._space = LatentSpace(
            users=fit_result.users,
            movies=fit_result.shared.withColumnRenamed("key", "movie_id"),
            seen=ratings.rows,
            seen_count=ratings.size,
            movie_count=ratings.movie_count,
            widths=[variant.width for variant in self.variants],
            offset=ratings.mean,
            scale=scale,
        )

    @staticmethod
    def groundwork(
        ratings: RatingSet, variants: Sequence[FactorSettings]
    ) -> dict[str, TrainingSet]:
        return {"training": _build_training_set(ratings).stored()}

    def parameters(self) -> DataFrame:
        """Return ``variant, kind, id, rating_count, global_mean, bias, factors`` for every 'user' and 'movie'."""
        param_cols = [
            F.lit(self.ratings.mean).alias("global_mean"),
            "bias",
            F.col("factors").cast("array<double>"),
        ]
        users = self._space.users.withColumnsRenamed(
            {"user_id": "id", "support": "rating_count"}
        )
        movies = self._space.movies.join(self.ratings.movies, "movie_id")
        return users.select(
            "variant", F.lit("user").alias("kind"), "id", "rating_count", *param_cols
        ).union(
            movies.select(
                "variant", F.lit("movie"), "movie_id", "rating_count", *param_cols
            )
        )

    def known_users(self) -> DataFrame:
        return self._space.users.filter("variant = 0").select("user_id")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict each pair's rating and flag ``known_user`` and ``known_movie``; unknown ids contribute zero."""
        rating = self._space.scale.clip(F.col("score"))
        scored = self._space.score(pairs)
        return scored.withColumns(
            {"predicted_rating": rating, "predicted_score": rating}
        ).drop("score")

    def recommend(self, users: DataFrame, tolerance: float = 0.0) -> DataFrame:
        """Return the top unseen movies by clipped prediction; no omitted movie is more than ``tolerance`` better."""
        return self._space.recommend(users, tolerance)


def _build_training_set(ratings: RatingSet) -> TrainingSet:
    layout = BlockLayout.of(ratings, _RATINGS_PER_BLOCK)
    rows = ratings.rows.select(
        "user_id", "movie_id", (F.col("rating") - ratings.mean).alias("centered")
    )
    return TrainingSet(
        _FactorBlock, layout.assign(rows), layout, ratings, ratings.movie_count
    )


class _FactorBlock(UserBlock):
    """Runs gradient descent on the regularised squared error, updating users and then movies in each epoch."""

    epochs_per_round = 1

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
        self.user_ids, self.lengths = np.unique(rows["user_id"], return_counts=True)
        self.keys, movie_idx, self.movie_lengths = np.unique(
            rows["movie_id"], return_inverse=True, return_counts=True
        )
        self.movies = movie_idx.astype(np.int32)
        self.by_movie = np.argsort(movie_idx, kind="stable").astype(np.int32)
        self.ratings = arrays.values(rows, "centered").astype(np.float32)

    @staticmethod
    def sum_bytes(settings: FactorSettings) -> int:
        return 4 * (settings.width + 2)

    @staticmethod
    def user_bytes(settings: FactorSettings) -> int:
        return 4 * settings.width

    def start(self, settings: FactorSettings) -> None:
        self.users = _init_parameters(self.user_ids, settings, stream=0)
        self.shared = _init_parameters(self.keys, settings, stream=1)

    def user_sums(self, settings: FactorSettings, epoch: int) -> np.ndarray:
        return _gradient_sums(
            self.users, self.lengths, self.shared, self.movies, self.ratings
        )

    def step_users(
        self, settings: FactorSettings, user_idx: np.ndarray | slice, totals: np.ndarray
    ) -> None:
        self.users[user_idx] += _gradient_step(self.users[user_idx], totals, settings)

    def shared_sums(self, settings: FactorSettings, epochs: range) -> np.ndarray:
        user_idx = arrays.owners(self.lengths)[self.by_movie]
        return _gradient_sums(
            self.shared,
            self.movie_lengths,
            self.users,
            user_idx,
            self.ratings[self.by_movie],
        )

    def step_shared(self, settings: FactorSettings, totals: np.ndarray) -> None:
        self.shared += _gradient_step(self.shared, totals, settings)


def _init_parameters(
    ids: np.ndarray, settings: FactorSettings, stream: int
) -> np.ndarray:
    parameters = _INIT_SCALE * arrays.deterministic_noise(
        ids, settings.width, settings.seed, stream
    )
    parameters[:, 0] = 0
    return parameters.astype(np.float32)


def _gradient_sums(
    params: np.ndarray,
    lengths: np.ndarray,
    fixed: np.ndarray,
    fixed_idx: np.ndarray,
    ratings: np.ndarray,
) -> np.ndarray:
    """Return the rating count and the squared error's factor curvature and negative gradient per row of ``params``.

    Each row has ``lengths`` consecutive ratings. ``fixed_idx`` maps each rating to a row of ``fixed``, the
    parameter matrix that is held constant in this step.
    """
    sums = np.empty((len(params), params.shape[1] + 2), np.float32)
    offsets = arrays.lengths_to_offsets(lengths)
    sums[:, 0] = lengths
    sums[:, 1] = np.add.reduceat(
        np.einsum("ij,ij->i", fixed[:, 1:], fixed[:, 1:])[fixed_idx], offsets[:-1]
    )
    for row_slice in arrays.split_by_cost(lengths, _WORKING_SET // params.shape[1]):
        rating_slice = slice(offsets[row_slice.start], offsets[row_slice.stop])
        fixed_rows = fixed[fixed_idx[rating_slice]]
        errors = ratings[rating_slice] - fixed_rows[:, 0]
        fixed_rows[:, 0] = 1
        errors -= np.einsum(
            "ij,ij->i",
            np.repeat(params[row_slice], lengths[row_slice], axis=0),
            fixed_rows,
        )
        sums[row_slice, 2:] = np.add.reduceat(
            errors[:, None] * fixed_rows, offsets[row_slice] - rating_slice.start
        )
    return sums


def _gradient_step(
    params: np.ndarray, totals: np.ndarray, settings: FactorSettings
) -> np.ndarray:
    """Return the parameter update for one gradient step per rating, given :func:`_gradient_sums` over all ratings.

    The steps are summed in closed form, which approaches the minimum along the gradient and never
    overshoots it, however many ratings a movie has.
    """
    totals = totals.astype(np.float32, copy=False)
    counts = totals[:, :1]
    curvatures = (
        totals[:, :2].astype(np.float64) / counts + settings.regularization + EPSILON
    )
    step_sizes = (
        -np.expm1(-settings.learning_rate * curvatures * counts) / curvatures
    ).astype(np.float32)
    step = totals[:, 2:] / counts - settings.regularization * params
    step[:, :1] *= step_sizes[:, :1]
    step[:, 1:] *= step_sizes[:, 1:]
    return step
