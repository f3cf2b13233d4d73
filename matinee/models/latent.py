"""Scoring for latent factor models, which represent each user and movie as a bias and a factor vector."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.arrays import ArrowBatch
from matinee.functions.numeric import EPSILON, RatingScale, dot
from matinee.models import selection
from matinee.models.latent_shards import AppealMap
from matinee.models.shards import (
    Kernel,
    MovieShards,
    merge_top_n_lists,
    required_shard_count,
    plan_shard_waves,
)
from matinee.operators.ratings import USER_MOVIE_KEYS, of_users
from matinee.operators.skew import lookup_join
from matinee.session import disable_broadcast
from matinee.sources.scratch import materialize, job_cached_property

UNBOUNDED_SCALE = RatingScale(float("-inf"), float("inf"))

# Number of highest-bias movies scored first to establish a pruning threshold for the rest.
_PROBE_MOVIES = 64

# Maximum movies per shard. Each task holds several copies of its shard and scans it once per chunk of users.
_MOVIES_PER_SHARD = 2**16

_LIST_KEYS = ["variant", "user_id", "top_n"]


@dataclass(frozen=True)
class LatentSpace:
    """User and movie vectors. A pair's score is ``offset`` plus both biases plus the dot product of the factors.

    Attributes:
        users: ``variant, user_id, bias, factors``.
        movies: ``variant, movie_id, bias, factors`` of the candidate movies.
        seen: ``user_id, movie_id`` pairs to exclude from recommendations.
        seen_count: Upper bound on the row count of ``seen``.
        movie_count: Number of movies per variant.
        widths: Vector dimension of each variant.
        scale: Range that recommendation scores are clipped to before ranking.
        text_ties: Break ties by movie id lexicographically instead of numerically.
    """

    users: DataFrame
    movies: DataFrame
    seen: DataFrame
    seen_count: int
    movie_count: int
    widths: Sequence[int]
    offset: float = 0.0
    scale: RatingScale = UNBOUNDED_SCALE
    text_ties: bool = False

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``variant``, the unclipped ``score``, ``known_user`` and ``known_movie`` to user-movie pairs.

        Unknown ids are treated as having zero bias and zero factors.
        """
        users, movies = (
            df.selectExpr(
                "variant",
                f"{entity}_id",
                f"bias AS {entity}_bias",
                f"factors AS {entity}_factors",
            )
            for entity, df in (("user", self.users), ("movie", self.movies))
        )
        lookup_shape = self.movie_count * len(self.widths), max(self.widths)
        variants = F.expr(
            f"if(variant IS NULL, sequence(0, {len(self.widths) - 1}), array(variant))"
        )
        terms = [
            F.col("user_bias"),
            F.col("movie_bias"),
            dot("user_factors", "movie_factors"),
        ]
        variant_pairs = pairs.join(users, "user_id", "left").withColumn(
            "variant", F.explode(variants)
        )
        return lookup_join(
            variant_pairs,
            movies,
            ["variant", "movie_id"],
            ["user_id"],
            *lookup_shape,
            "left",
        ).select(
            "variant",
            *pairs.columns,
            sum(
                (F.coalesce(term, F.lit(0.0)) for term in terms), F.lit(self.offset)
            ).alias("score"),
            F.col("user_bias").isNotNull().alias("known_user"),
            F.col("movie_bias").isNotNull().alias("known_movie"),
        )

    def recommend(self, users: DataFrame, tolerance: float = 0.0) -> DataFrame:
        """Return the top-N unseen movies for each ``user_id, top_n`` row.

        A movie is pruned if its Cauchy-Schwarz bound shows that it cannot beat the top-N threshold by more
        than ``tolerance``. Results are exact when the tolerance is 0. For large catalogues, the same rule
        prunes entire shards per user (:mod:`matinee.models.latent_shards`).
        """
        users = users.select("user_id", "top_n")
        user_vectors = self.users.select("variant", "user_id", "bias", "factors")
        kernel = partial(
            _rank_candidates, offset=self.offset, scale=self.scale, tolerance=tolerance
        )
        if self._shard_count > 1:
            return self._lists_by_waves(
                user_vectors.join(users, "user_id"), kernel, tolerance
            ).drop("top_n")
        requests = _with_seen_movies(users, of_users(self.seen, users), ["user_id"])
        return self._shards.apply(
            user_vectors.join(requests, "user_id"), kernel, selection.LIST_SCHEMA
        ).drop("top_n")

    def _lists_by_waves(
        self, requests: DataFrame, kernel: Kernel, tolerance: float
    ) -> DataFrame:
        """Score the first shard for all users, then only shards that may beat a user's current top-N threshold."""
        first_wave, *later_waves = plan_shard_waves(range(self._shard_count))
        order_sql = "-entry.score, " + (
            "string(entry.movie_id)" if self.text_ties else "entry.movie_id"
        )
        requests = materialize(requests, "asking-users")
        top_n_lists = self._visit(
            requests.withColumn("shard", F.lit(first_wave[0])), first_wave, kernel
        )
        for wave in later_waves:
            top_n_lists = materialize(top_n_lists, "lists-so-far")
            active_requests = requests.join(
                disable_broadcast(top_n_lists.filter("top_n > 0")), _LIST_KEYS
            )
            active_requests = active_requests.select(
                *requests.columns, self._bar(tolerance).alias("bar")
            )
            shard_requests = materialize(
                self._map.visits(active_requests, wave).drop("bar"), "shard-visits"
            )
            max_shard = shard_requests.agg(F.max("shard")).first()[0]
            if max_shard is not None:
                top_n_lists = merge_top_n_lists(
                    top_n_lists.union(
                        self._visit(
                            shard_requests, range(wave[0], max_shard + 1), kernel
                        )
                    ),
                    order_sql,
                )
        return top_n_lists

    def _bar(self, tolerance: float) -> Column:
        """Return the minimum movie bias plus factor dot product needed to enter a user's top-N ``scores``.

        The threshold is -inf if the list is not full or ends at the scale's lower bound, where clipped scores tie.
        """
        lowest_score = F.try_element_at("scores", F.lit(-1))
        accepts_any_movie = (F.size("scores") < F.col("top_n")) | (
            lowest_score <= self.scale.low
        )
        return F.when(accepts_any_movie, float("-inf")).otherwise(
            lowest_score + tolerance - self.offset - F.col("bias")
        )

    def _visit(
        self, shard_requests: DataFrame, wave: Sequence[int], kernel: Kernel
    ) -> DataFrame:
        seen = self._map.located(
            of_users(self.seen.select(USER_MOVIE_KEYS), shard_requests), wave
        )
        requests_with_seen = _with_seen_movies(
            shard_requests, seen, ["variant", "user_id", "shard"]
        )
        return self._shards.only(wave).apply(
            requests_with_seen, kernel, selection.LIST_SCHEMA
        )

    @job_cached_property
    def _shard_count(self) -> int:
        size_bytes = 12 * self.movie_count * sum(width + 2 for width in self.widths)
        shard_count = max(
            required_shard_count(self.movies.sparkSession, size_bytes),
            math.ceil(self.movie_count / _MOVIES_PER_SHARD),
        )
        return min(shard_count, max(self.movie_count, 1))

    @job_cached_property
    def _map(self) -> AppealMap:
        return AppealMap.of(
            self.users, self.movies, self.movie_count, self.widths, self._shard_count
        )

    @job_cached_property
    def _shards(self) -> MovieShards:
        shard_count = self._shard_count
        movie_vectors = (
            self._map.movies
            if shard_count > 1
            else self.movies.select("variant", "movie_id", "bias", "factors")
        )
        prepare_shard = partial(_candidates, text_ties=self.text_ties)
        return MovieShards(
            movie_vectors,
            shard_count,
            prepare_shard,
            self.seen_count * len(self.widths),
        )


def _with_seen_movies(rows: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Add a ``seen`` array of movie ids, joined on ``keys``. Its length is bounded by the shard size."""
    seen_by_key = seen.groupBy(keys).agg(F.collect_list("movie_id").alias("seen"))
    return rows.join(seen_by_key, keys, "left").withColumn(
        "seen", F.coalesce("seen", F.array())
    )


def _candidates(table: pa.Table, text_ties: bool) -> dict[int, dict[str, np.ndarray]]:
    """Build a shard's movie arrays per variant, sorted by id. Each vector is the bias followed by the factors."""
    candidates_by_variant = {}
    for variant, movies in arrays.iter_groups(table.sort_by("movie_id"), "variant"):
        movie_ids = movies["movie_id"]
        vectors = np.column_stack(
            [arrays.values(movies, "bias"), arrays.column_to_matrix(movies, "factors")]
        )
        candidates_by_variant[variant] = {
            "ids": np.asarray(movie_ids),
            "vectors": vectors,
            "coarse": vectors.astype(np.float32),
            "norms": np.linalg.norm(vectors[:, 1:], axis=1),
            "probes": np.argsort(-vectors[:, 0], kind="stable")[:_PROBE_MOVIES],
            "tie_order": np.asarray(
                pc.sort_indices(
                    movie_ids.cast(pa.string()) if text_ties else movie_ids
                ),
                dtype=np.int64,
            ),
        }
    return candidates_by_variant


def _rank_candidates(
    batches: Iterable[ArrowBatch],
    shard: dict,
    offset: float,
    scale: RatingScale,
    tolerance: float,
) -> Iterator[pa.RecordBatch]:
    """Prefilter movies in single precision, then rank the remaining candidates by exact score.

    Exact scores are summed per pair so that movies with identical vectors tie in every task.
    """
    for variant, group in (
        group for batch in batches for group in arrays.iter_groups(batch, "variant")
    ):
        movies = shard[variant]
        users_per_chunk = 4 * selection.SCORES_PER_CHUNK // len(movies["ids"])
        for users in arrays.iter_chunks(
            arrays.sort_by_array_length(group, "seen"), users_per_chunk
        ):
            baselines = offset + arrays.values(users, "bias")
            user_vectors = np.column_stack(
                [np.ones(users.num_rows), arrays.column_to_matrix(users, "factors")]
            )
            user_indices, movie_indices = _prefilter_candidates(
                users,
                user_vectors,
                movies,
                scale.low - baselines,
                scale.high - baselines,
                tolerance,
            )
            scores = baselines[user_indices]
            for chunk in arrays.split_by_cost(
                np.full(len(user_indices), user_vectors.shape[1]),
                selection.SCORES_PER_CHUNK,
            ):
                scores[chunk] += (
                    user_vectors[user_indices[chunk]]
                    * movies["vectors"][movie_indices[chunk]]
                ).sum(axis=1)
            scores = np.clip(scores, scale.low, scale.high)
            yield from selection.build_top_n_lists(
                [variant],
                users,
                user_indices,
                movies["ids"][movie_indices],
                scores,
                scores,
            )


def _prefilter_candidates(
    users: ArrowBatch,
    vectors: np.ndarray,
    movies: dict,
    low: np.ndarray,
    high: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return user and movie indices of top-N candidates in tie-break order. Scores outside ``low``..``high`` tie."""
    max_top_n = selection.max_top_n(users)
    vectors_f32 = vectors.astype(np.float32)
    seen_users, seen_movies = selection.seen_indices(users, movies["ids"])
    biases = movies["vectors"][:, 0]
    dot_bounds = movies["norms"] * np.linalg.norm(vectors[:, 1:], axis=1).max()
    rounding_margin = (
        2
        * (vectors.shape[1] + 2)
        * np.finfo(np.float32).eps
        * (np.abs(biases) + dot_bounds).max()
        + EPSILON
    )

    def score_movies(movie_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return dot products with the given movies and the per-user threshold a top-N movie must exceed."""
        scores = vectors_f32 @ movies["coarse"][movie_indices].T
        movie_to_column = np.full(len(biases), -1)
        movie_to_column[movie_indices] = np.arange(len(movie_indices))
        scores[
            seen_users[movie_to_column[seen_movies] >= 0],
            movie_to_column[seen_movies][movie_to_column[seen_movies] >= 0],
        ] = -np.inf
        thresholds = (
            np.minimum(selection.top_k_lower_bound(scores, max_top_n), high)
            - rounding_margin
        )
        return scores, np.where(thresholds > low, thresholds, -np.inf)

    is_candidate = (
        biases + dot_bounds >= score_movies(movies["probes"])[1].min() + tolerance
    )
    is_candidate[movies["probes"]] = True
    candidate_indices = movies["tie_order"][is_candidate[movies["tie_order"]]]
    scores, thresholds = score_movies(candidate_indices)
    rows, columns = selection.cells(scores > thresholds.astype(np.float32)[:, None])
    return rows, candidate_indices[columns]
