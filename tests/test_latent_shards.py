"""Tests that sharded latent models return exact recommendations while pruning most shards for each user."""

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from matinee.functions.numeric import RatingScale
from matinee.models.latent import UNBOUNDED_SCALE, LatentSpace
from matinee.models.shards import plan_shard_waves
from matinee.session import BROADCAST_BYTES_KEY
from tests.helpers import configured

USERS, MOVIES, SHARDS = 60, 640, 16


class SyntheticLatentModel:
    """Random latent model with clustered user vectors, inverted and out-of-range users, and duplicate movie vectors."""

    def __init__(self, widths, scale=UNBOUNDED_SCALE, text_ties=False):
        rng = np.random.default_rng(3)
        self.widths = widths
        self.scale = scale
        self.text_ties = text_ties
        self.users = [rng.normal(0.3, 0.05, (USERS, width + 1)) for width in widths]
        self.movies = [
            np.tile(rng.normal(0, 0.3, (MOVIES // 2, width + 1)), (2, 1))
            for width in widths
        ]
        for vectors in self.users:
            vectors[0, 1:] *= -8
            vectors[1:3, 0] = 20, -20
        self.seen = rng.random((USERS, MOVIES)) < 0.1
        self.seen[3], self.seen[4, 4:], self.seen[5] = True, True, False
        self.top_n = [10] * (USERS - 3) + [0, 1, 90]

    @contextmanager
    def sharded(self, spark):
        def create_factors_df(id_column, matrices):
            rows = [
                {
                    "variant": variant,
                    id_column: entity_id,
                    "bias": vector[0],
                    "factors": vector[1:],
                }
                for variant, matrix in enumerate(matrices)
                for entity_id, vector in enumerate(matrix.tolist())
            ]
            schema = (
                f"variant int, {id_column} long, bias double, factors array<double>"
            )
            return spark.createDataFrame(pa.Table.from_pylist(rows), schema)

        seen_df = spark.createDataFrame(
            pa.table(dict(zip(("user_id", "movie_id"), np.nonzero(self.seen))))
        )
        tables = (
            create_factors_df("user_id", self.users),
            create_factors_df("movie_id", self.movies),
            seen_df,
        )
        size_bytes = 12 * MOVIES * sum(width + 2 for width in self.widths)
        with configured(spark, {BROADCAST_BYTES_KEY: size_bytes // SHARDS}):
            yield LatentSpace(
                *tables,
                self.seen.size,
                MOVIES,
                self.widths,
                3.0,
                self.scale,
                self.text_ties,
            )

    def lists(self, spark, tolerance=0.0):
        requests_df = spark.createDataFrame(
            list(enumerate(self.top_n)) + [(USERS, 10)], "user_id long, top_n int"
        )
        with self.sharded(spark) as space:
            return {
                (row.variant, row.user_id): row
                for row in space.recommend(requests_df, tolerance).collect()
            }

    def best(self, variant, user):
        user_vector = self.users[variant][user]
        movie_vectors = self.movies[variant]
        scores = (
            3.0
            + user_vector[0]
            + movie_vectors[:, 0]
            + (movie_vectors[:, 1:] * user_vector[1:]).sum(axis=1)
        )
        scores, tie_key = np.clip(scores, self.scale.low, self.scale.high), (
            str if self.text_ties else int
        )
        ranked = sorted(
            np.flatnonzero(~self.seen[user]).tolist(),
            key=lambda movie: (-scores[movie], tie_key(movie)),
        )
        return ranked[: self.top_n[user]], scores[ranked[: self.top_n[user]]].tolist()


@pytest.fixture
def visits(monkeypatch):
    """Record the number of rows sent to the shards in each wave."""
    row_counts = []
    original_visit = LatentSpace._visit

    def visit_spy(space, df, *args):
        row_counts.append(df.count())
        return original_visit(space, df, *args)

    monkeypatch.setattr(LatentSpace, "_visit", visit_spy)
    return row_counts


def test_waves_grow_and_cover_every_shard_once():
    assert plan_shard_waves(range(20)) == [
        range(1),
        range(1, 4),
        range(4, 16),
        range(16, 20),
    ]
    assert plan_shard_waves([]) == []


@pytest.mark.parametrize(
    "model",
    [
        SyntheticLatentModel([3, 6], RatingScale(0.5, 4.2)),
        SyntheticLatentModel([0, 4], text_ties=True),
    ],
    ids=["clipped scores", "ties by text and a variant without factors"],
)
def test_shard_pruning_returns_exact_recommendations(spark, visits, model):
    recommendations = model.lists(spark)
    assert len(recommendations) == visits[0] == 2 * USERS
    for key, row in recommendations.items():
        movie_ids, scores = model.best(*key)
        assert row.movie_ids == movie_ids
        assert row.scores == pytest.approx(scores, abs=1e-12)
    assert sum(visits) < 0.25 * len(recommendations) * SHARDS


def test_approximate_scores_are_within_tolerance(spark):
    model = SyntheticLatentModel([5])
    for key, row in model.lists(spark, tolerance=0.2).items():
        assert row.scores == pytest.approx(model.best(*key)[1], abs=0.2)
