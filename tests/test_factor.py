"""Tests for the matrix factorisation model and its bias-only baseline."""

from collections import Counter

import numpy as np
import pytest

from matinee.functions.numeric import RatingScale
from matinee.models import selection
from matinee.models.base import build_user_requests
from matinee.models.factor import FactorModel, FactorSettings
from matinee.operators.ratings import RatingSet
from matinee.queries import models as queries
from matinee.queries.inputs import QueryInputs
from matinee.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests.brute_force import ReferenceDataset, clip, mean
from tests.helpers import (
    assert_same_lists,
    configured,
    create_df,
    collect_lists_by_key,
    rmse,
)
from tests.odd_tables import COMPLETIST


class ReferenceFactorModel:
    """Reference implementation that predicts ratings from collected model parameters."""

    def __init__(self, params_df):
        self.rows = {(row.kind, row.id): row for row in params_df.collect()}
        self.mean = next(iter(self.rows.values())).global_mean

    def estimate(self, user, movie, factors=True):
        param_rows = [
            self.rows[key]
            for key in (("user", user), ("movie", movie))
            if key in self.rows
        ]
        dot_product = (
            np.dot(*(row.factors for row in param_rows))
            if factors and len(param_rows) == 2
            else 0
        )
        return self.mean + sum(row.bias for row in param_rows) + dot_product


@pytest.fixture(scope="module")
def result_of(prepare):
    return prepare(
        queries.raw_to_factor_predictions, queries.bias_baseline, queries.factor_fit
    )


@pytest.fixture(scope="module")
def fit(result_of):
    return ReferenceFactorModel(result_of(queries.factor_fit))


def test_every_user_and_movie_gets_parameters(fit, world):
    counts = {("user", key): len(rows) for key, rows in world.by_user.items()}
    counts |= {("movie", key): len(rows) for key, rows in world.by_movie.items()}
    assert {key: row.rating_count for key, row in fit.rows.items()} == counts
    assert all(
        len(row.factors) == 20 and np.isfinite(row.factors).all()
        for row in fit.rows.values()
    )
    assert fit.mean == pytest.approx(world.mean)


def test_predictions_match_reference_including_unknown_ids(result_of, fit, world):
    rows = result_of(queries.factor_predict).collect()
    assert {
        (row.user_id, row.movie_id): row.true_rating for row in rows
    } == world.holdout
    assert [row.predicted_rating for row in rows] == pytest.approx(
        [clip(fit.estimate(*row[:2])) for row in rows]
    )
    assert all(row.known_user == (row.user_id in world.by_user) for row in rows)
    assert all(row.known_movie == (row.movie_id in world.by_movie) for row in rows)


def test_recommendations_match_brute_force(result_of, fit, world):
    expected = {
        user: world.best(user, world.by_movie, lambda m: clip(fit.estimate(user, m)))
        for user in world.by_user
    }
    assert expected.pop(COMPLETIST) == []
    assert_same_lists(collect_lists_by_key(result_of(queries.factor_top_n)), expected)


def test_model_is_unchanged_when_catalog_exceeds_broadcast_limit(
    spark, train, fit, world
):
    """The narrow rating scale also tests tie-breaking, as most scores are clipped to one of its bounds."""
    with configured(spark, {BROADCAST_BYTES_KEY: 6000, GROUP_ROWS_KEY: 250}):
        model = FactorModel(
            train, scale=RatingScale(world.mean - 0.005, world.mean + 0.005)
        )
        recs = collect_lists_by_key(
            model.recommend(build_user_requests(model.known_users()))
        )
    assert ReferenceFactorModel(model.parameters().drop("variant")).rows == fit.rows

    def make_scorer(user):
        return lambda movie: float(
            np.clip(fit.estimate(user, movie), world.mean - 0.005, world.mean + 0.005)
        )

    assert_same_lists(
        recs,
        {
            user: world.best(user, world.by_movie, make_scorer(user))
            for user in world.by_user
        },
    )


def test_variants_trained_together_are_independent(train, fit):
    model = FactorModel(
        train,
        [
            FactorSettings(epochs=11),
            FactorSettings(factors=3, epochs=2),
            FactorSettings(),
        ],
    )
    assert (
        ReferenceFactorModel(
            model.parameters().filter("variant = 2").drop("variant")
        ).rows
        == fit.rows
    )


def test_recovers_synthetic_low_rank_ratings(spark):
    rng = np.random.default_rng(1)
    matrix = (3 + rng.normal(0, 0.6, (200, 2)) @ rng.normal(0, 0.8, (2, 40))).clip(
        0.5, 5
    )
    rows = [
        (user, movie, float(value), bool(rng.random() < 0.7))
        for (user, movie), value in np.ndenumerate(matrix)
    ]
    ratings_df = create_df(
        spark, "user_id bigint, movie_id bigint, rating double, known boolean", rows
    )
    model = FactorModel(
        RatingSet.of(ratings_df.filter("known")),
        [FactorSettings(4, 15, learning_rate=0.1)],
    )
    predictions = model.predict(ratings_df.filter("NOT known")).collect()
    assert (
        rmse(row.predicted_rating - row.rating for row in predictions)
        < 0.3 * matrix.std()
    )


def test_model_beats_mean_baseline_on_supplied_data(spark, supplied):
    data_dir = supplied("sf0.01")
    dataset = ReferenceDataset.read(data_dir)
    model = ReferenceFactorModel(queries.factor_fit(spark, data_dir))

    def compute_rmse(ratings, predict):
        return rmse(predict(*pair) - rating for pair, rating in ratings.items())

    assert compute_rmse(dataset.ratings, model.estimate) < compute_rmse(
        dataset.ratings, lambda *pair: model.estimate(*pair, factors=False)
    )
    assert compute_rmse(dataset.ratings, model.estimate) <= 0.97 * compute_rmse(
        dataset.ratings, lambda *_: dataset.mean
    )
    assert compute_rmse(dataset.holdout, model.estimate) <= 0.95 * compute_rmse(
        dataset.holdout, lambda *_: dataset.mean
    )

    exact = collect_lists_by_key(queries.factor_top_n(spark, data_dir))
    approx = collect_lists_by_key(queries.factor_top_n_approx(spark, data_dir))
    assert all(
        len(approx[user]) == 10 and approx[user][-1][1] >= entries[-1][1] - 0.001
        for user, entries in exact.items()
    )
    users_by_rating_count = sorted(
        dataset.by_user, key=lambda user: len(dataset.seen(user))
    )
    for user in users_by_rating_count[:5] + users_by_rating_count[-15:]:
        scores = {
            movie: clip(model.estimate(user, movie)) for movie in dataset.by_movie
        }
        assert_same_lists(
            {user: exact[user]}, {user: dataset.best(user, scores, scores.get)}
        )


def test_approx_top_n_scans_fraction_of_catalog(spark, supplied, monkeypatch):
    model = FactorModel(QueryInputs(spark, supplied("sf0.01")).train())
    scanned_count = spark.sparkContext.accumulator(0)
    original_cells = selection.cells
    monkeypatch.setattr(
        selection,
        "cells",
        lambda mask: scanned_count.add(mask.size) or original_cells(mask),
    )
    user_count = len(
        model.recommend(
            build_user_requests(model.known_users()), tolerance=0.001
        ).collect()
    )
    assert 0 < scanned_count.value < user_count * model.ratings.movie_count / 4


def test_raw_file_pipeline_fits_on_train_split_only(result_of, inputs):
    predictions_df = result_of(queries.raw_to_factor_predictions)
    rows = predictions_df.collect()
    cleaned_rows = inputs.delivery().ratings.collect()
    rating_counts = Counter(row.user_id for row in cleaned_rows)
    assert sorted(row[:3] for row in rows) == sorted(
        row[:3] for row in cleaned_rows if rating_counts[row.user_id] >= 2
    )
    validation_counts = Counter(
        row.user_id for row in rows if row.split == "validation"
    )
    assert validation_counts == Counter(
        {user: 3 * count // 10 for user, count in rating_counts.items()}
    )

    model = ReferenceFactorModel(
        FactorModel(RatingSet.of(predictions_df.filter("split = 'train'"))).parameters()
    )
    assert [row.predicted_rating for row in rows] == pytest.approx(
        [clip(model.estimate(*row[:2])) for row in rows]
    )


def test_baseline_biases_are_coordinate_wise_optimal(result_of, world):
    biases = {
        (row.kind, row.id): row.bias
        for row in result_of(queries.bias_baseline).collect()
    }
    assert len(biases) == len(world.by_user) + len(world.by_movie)
    for kind, other_kind, groups in (
        ("user", "movie", world.by_user),
        ("movie", "user", world.by_movie),
    ):
        for key, ratings in groups.items():
            optimum = (
                mean(
                    rating - world.mean - biases[other_kind, other_id]
                    for other_id, rating in ratings.items()
                )
                / 1.02
            )
            assert biases[kind, key] == pytest.approx(optimum, abs=0.001)


def test_rejects_missing_columns_and_invalid_settings(spark):
    with pytest.raises(ValueError, match="movie_id, rating, user_id"):
        RatingSet.of(spark.range(1))
    with pytest.raises(ValueError, match="learning_rate"):
        FactorSettings(learning_rate=0)
