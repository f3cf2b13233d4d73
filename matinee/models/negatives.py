"""Deterministic negative sampling for the feature-hybrid model, independent of block assignment.

The model sees only a movie's features, so the catalogue is represented by its distinct feature vectors (*profiles*).
Movies are indexed contiguously by profile using cumulative counts, and a user's rated movies are treated as the
first indices of their profile. Each sample is a movie index derived from a hash of user, rated movie, epoch and
attempt. All samples are therefore known before training, so each block can join just the data needed to evaluate them.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.arrays import ArrowBatch
from matinee.models.layout import BlockLayout
from matinee.operators.ordering import with_global_row_number
from matinee.operators.skew import lookup_join
from matinee.session import disable_broadcast, repartition_across_cores
from matinee.sources.scratch import materialize

_SAMPLES_PER_BATCH = 2**20


class Profiles(NamedTuple):
    """Sparse matrix of distinct feature vectors, sorted by ``ids``, with each profile's first movie index."""

    ids: np.ndarray
    first_movies: np.ndarray
    feature_counts: np.ndarray
    feature_ends: np.ndarray
    features: np.ndarray
    values: np.ndarray
    keys: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Profiles":
        """Build from ``profile, first_movie, key, feature, weight`` rows. Featureless profiles have a null ``key``."""
        table = table.sort_by([("profile", "ascending"), ("key", "ascending")])
        profile_ids, first_rows = np.unique(table["profile"], return_index=True)
        entries = table.filter(pc.field("key").is_valid())
        keys, first_entries, feature_indices = np.unique(
            entries["key"], return_index=True, return_inverse=True
        )
        feature_counts = np.bincount(
            np.searchsorted(profile_ids, arrays.values(entries, "profile")),
            minlength=len(profile_ids),
        )
        names = np.asarray(entries["feature"].take(first_entries))
        weights = arrays.values(entries, "weight")
        movie_offsets = arrays.values(table, "first_movie")[first_rows]
        return cls(
            profile_ids,
            movie_offsets,
            feature_counts,
            feature_counts.cumsum(),
            feature_indices,
            weights,
            keys,
            names,
        )

    @classmethod
    def of_all(cls, table: pa.Table) -> "Profiles":
        """Build from the full catalogue, deriving ``first_movie`` from the per-profile ``movies`` counts."""
        _, first_rows, profile_indices = np.unique(
            table["profile"], return_index=True, return_inverse=True
        )
        movie_offsets = arrays.lengths_to_offsets(
            arrays.values(table, "movies")[first_rows]
        )
        return cls.of(
            table.append_column("first_movie", pa.array(movie_offsets[profile_indices]))
        )


class RatedMovies:
    """Counts of rated ``movies``, keyed by user index and profile index in ``catalog``."""

    def __init__(
        self,
        catalog: Profiles,
        users: np.ndarray,
        profile_indices: np.ndarray,
        movies: np.ndarray,
    ) -> None:
        self._first_movies = catalog.first_movies
        pair_keys, inverse_indices = np.unique(
            users * len(catalog.ids) + profile_indices, return_inverse=True
        )
        self._cells = np.append(pair_keys, np.iinfo(np.int64).max)
        self._movies = np.bincount(inverse_indices, movies, len(self._cells))

    def look_up(
        self, users: np.ndarray, movie_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each movie's profile index and whether the movie is unrated by the corresponding user."""
        profile_indices = (
            np.searchsorted(self._first_movies, movie_indices, "right") - 1
        )
        pair_keys = users * len(self._first_movies) + profile_indices
        positions = np.searchsorted(self._cells, pair_keys)
        return profile_indices, movie_indices - self._first_movies[
            profile_indices
        ] >= self._movies[positions] * (self._cells[positions] == pair_keys)


def hash_examples(examples: ArrowBatch) -> np.ndarray:
    """Hash each row's ``user_id`` and ``movie_id``."""
    user_ids, movie_ids = (
        arrays.values(examples, name).view(np.uint64)
        for name in ("user_id", "movie_id")
    )
    return arrays.mix64(arrays.mix64(user_ids) + movie_ids)


def sampling_offsets(seed: int, epoch: int, attempts: int) -> np.ndarray:
    """Generate seeded hash offsets so that samples vary across attempts and epochs."""
    return np.random.default_rng([seed, epoch]).integers(
        2**64, size=attempts, dtype=np.uint64
    )


def sample_movie_indices(
    keys: np.ndarray, offsets: np.ndarray, movie_count: int
) -> np.ndarray:
    """Sample movie indices uniformly, using keys from :func:`hash_examples` and offsets from :func:`sampling_offsets`."""
    return (arrays.mix64(keys + offsets) % np.uint64(movie_count)).view(np.int64)


def with_negative_sampling_rows(
    examples: DataFrame,
    movies: DataFrame,
    profiles: DataFrame | None,
    layout: BlockLayout,
    offsets: np.ndarray,
    movie_count: int,
) -> DataFrame:
    """Append the lookup rows each ``block`` needs to evaluate its examples' negative samples for all ``offsets``.

    For users with a split history, add their count of rated ``movies`` for each profile sampled in the block. Unless
    all profiles are broadcast, also add the ``profiles`` rows referenced by the block's examples or samples.
    """
    if profiles is None and not (layout.split_users and len(offsets)):
        return examples
    examples = materialize(examples, "examples")
    indexed_movies = with_global_row_number(
        movies, ["profile", "movie_id"], "number", start=0
    ).select("number", "profile")

    def sample_profiles(df: DataFrame, *by: str) -> DataFrame:
        schema = df.select(*by, F.lit(0).cast("long").alias("number")).schema
        samples = repartition_across_cores(df, *by).mapInArrow(
            partial(_sample_negatives, by=by, offsets=offsets, movie_count=movie_count),
            schema,
        )
        return lookup_join(samples, indexed_movies, "number", by, movie_count).select(
            *by, "profile"
        )

    dfs = [examples]
    if layout.split_users:
        split_examples = examples.filter("is_split")
        rated_counts = split_examples.groupBy("user_id", "profile").agg(
            F.count("*").alias("movies")
        )
        dfs.append(
            disable_broadcast(
                sample_profiles(split_examples, "block", "user_id").distinct()
            ).join(rated_counts, ["user_id", "profile"])
        )
    if profiles is not None:
        # Assign every feature to a block so that those absent from all examples and samples keep their initial parameters.
        covering_profiles = profiles.groupBy("key").agg(
            F.min("profile").alias("profile")
        )
        covering_profiles = covering_profiles.select(
            F.pmod("profile", F.lit(layout.blocks)).cast("int"), "profile"
        )
        required_profiles = (
            examples.select("block", "profile")
            .union(sample_profiles(examples, "block"))
            .union(covering_profiles)
            .distinct()
        )
        movie_offsets = indexed_movies.groupBy("profile").agg(
            F.min("number").alias("first_movie")
        )
        profile_features = profiles.drop("movies").join(movie_offsets, "profile")
        dfs.append(
            required_profiles.join(disable_broadcast(profile_features), "profile")
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _sample_negatives(
    batches: Iterable[pa.RecordBatch],
    by: tuple[str, ...],
    offsets: np.ndarray,
    movie_count: int,
) -> Iterator[pa.RecordBatch]:
    for examples in (
        chunk
        for batch in batches
        for chunk in arrays.iter_chunks(batch, _SAMPLES_PER_BATCH // (len(offsets) + 1))
    ):
        movie_indices = sample_movie_indices(
            hash_examples(examples)[:, None], offsets, movie_count
        )
        key_cols = {
            name: np.repeat(arrays.values(examples, name), len(offsets)) for name in by
        }
        yield from pa.table(key_cols | {"number": movie_indices.ravel()}).group_by(
            [*by, "number"]
        ).aggregate([]).to_batches()
