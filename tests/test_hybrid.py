"""Tests for the feature-based hybrid model."""

import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matinee.evaluation.evaluator import Evaluator
from matinee.models import hybrid, layout
from matinee.models.base import build_user_requests
from matinee.models.families import MODEL_FAMILIES
from matinee.models.hybrid import HybridModel
from matinee.models.hybrid_block import LOSSES, HybridSettings
from matinee.models.negatives import (
    Profiles,
    RatedMovies,
    sampling_offsets,
    sample_movie_indices,
    hash_examples,
)
from matinee.models.training import fit_blocks
from matinee.operators.catalog import Catalog
from matinee.operators.ratings import RatingSet
from matinee.queries import models as queries
from matinee.queries.inputs import QueryInputs
from matinee.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from matinee.validation import DataCheckError
from tests.brute_force import ReferenceDataset, clip, mean
from tests.helpers import (
    assert_same_lists,
    configured,
    create_df,
    collect_lists_by_key,
    get_movie_ids,
    rmse,
)


class ReferenceHybridModel:
    """Reference implementation that computes scores from collected model parameters."""

    def __init__(self, params_df, world):
        self.rows = {(row.kind, row.name): row for row in params_df.collect()}
        years = {
            movie: re.search(r"\(([0-9]{4})\)\s*\Z", title)
            for movie, title in world.titles.items()
        }
        years = {movie: int(match[1]) if match else 0 for movie, match in years.items()}
        min_year = min(years.values())
        max_year = max(years.values())
        self.features = {
            movie: {f"genre_{genre}": 1.0 for genre in sorted(world.pieces[movie])}
            for movie in years
        }
        for movie, year in years.items():
            self.features[movie] |= (
                {"release_year": (year - min_year) / (max_year - min_year)}
                if year > min_year
                else {}
            )
        zero_vector = 0 * self._vector(*next(iter(self.rows)))
        self.movies = {
            movie: sum(
                (
                    weight * self._vector("feature", name)
                    for name, weight in features.items()
                ),
                zero_vector,
            )
            for movie, features in self.features.items()
        }
        self.users = {
            int(name): self._vector(kind, name)
            for kind, name in self.rows
            if kind == "user"
        }

    def _vector(self, kind, name):
        return np.array([self.rows[kind, name].bias, *self.rows[kind, name].factors])

    def score(self, user, movie):
        user, movie = self.users[user], self.movies[movie]
        return float(user[0] + movie[0] + user[1:] @ movie[1:])


@pytest.fixture(scope="module")
def result_of(prepare):
    return prepare(queries.hybrid_fit, queries.hybrid_predict, queries.hybrid_top_n)


@pytest.fixture(scope="module")
def fit(result_of, world):
    return ReferenceHybridModel(result_of(queries.hybrid_fit), world)


@pytest.fixture(scope="module")
def examples(world):
    return {
        pair: rating
        for pair, rating in world.ratings.items()
        if pair[1] in world.titles
    }


def test_users_with_examples_and_all_features_get_parameters(fit, examples):
    support = Counter(("user", str(user)) for user, _ in examples)
    support += Counter(
        ("feature", name) for features in fit.features.values() for name in features
    )
    assert {key: row.support for key, row in fit.rows.items()} == support
    assert all(
        len(row.factors) == 30 and np.isfinite(row.factors).all()
        for row in fit.rows.values()
    )
    assert mean(fit.score(*pair) > 0 for pair in examples) >= 0.9


def test_ratings_are_calibrated_by_least_squares_on_training_scores(
    result_of, fit, world, examples
):
    rows = result_of(queries.hybrid_predict).collect()
    known_pairs = [
        (user, movie)
        for user, movie in world.holdout
        if user in fit.users and movie in fit.movies
    ]
    assert sorted(row[:2] for row in rows) == sorted(known_pairs)
    assert [row.predicted_score for row in rows] == pytest.approx(
        [fit.score(*row[:2]) for row in rows]
    )
    calibrate = np.poly1d(
        np.polyfit([fit.score(*pair) for pair in examples], list(examples.values()), 1)
    )
    expected_ratings = [clip(calibrate(row.predicted_score)) for row in rows]
    assert [row.predicted_rating for row in rows] == pytest.approx(
        expected_ratings, abs=1e-9
    )


def test_recommendations_match_brute_force_including_ties(result_of, fit, world):
    expected = {
        user: world.best(user, fit.movies, partial(fit.score, user), tie=str)
        for user in fit.users
    }
    assert_same_lists(collect_lists_by_key(result_of(queries.hybrid_top_n)), expected)


def test_model_is_unchanged_when_catalog_exceeds_broadcast_limit(
    spark, train, catalog, fit, world
):
    with configured(spark, {BROADCAST_BYTES_KEY: 2000}):
        model = HybridModel(train, catalog)
        recs = collect_lists_by_key(
            model.recommend(build_user_requests(model.known_users(), 1000))
        )
    assert (
        ReferenceHybridModel(model.parameters().drop("variant"), world).rows == fit.rows
    )
    expected = {
        user: world.best(user, fit.movies, partial(fit.score, user), 1000, str)
        for user in fit.users
    }
    assert_same_lists(recs, expected)


def test_negative_sampling_is_independent_of_execution_plan(spark, train, catalog):
    def fit_params():
        variants = [HybridSettings(4, 5, 0.05, loss) for loss in ("bpr", "warp")]
        return sorted(HybridModel(train, catalog, variants).parameters().collect())

    broadcast_params = fit_params()
    with configured(spark, {BROADCAST_BYTES_KEY: 2000}):
        assert fit_params() == broadcast_params


def test_splitting_user_histories_preserves_scores(inputs, train, catalog, monkeypatch):
    def fit_and_predict():
        variants = [HybridSettings(4, 7, 0.05, loss) for loss in LOSSES] + [
            HybridSettings(4, 5)
        ]
        return sorted(
            HybridModel(train, catalog, variants).predict(inputs.holdout()).collect()
        )

    expected = fit_and_predict()
    monkeypatch.setattr(layout, "LONGEST_HISTORY", 5)
    monkeypatch.setattr(layout, "_BLOCK_MULTIPLE", 7)
    assert layout.BlockLayout.of(train, 1000).split_users > 10
    actual = fit_and_predict()
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    np.testing.assert_allclose(
        [row[-2:] for row in actual], [row[-2:] for row in expected], rtol=0, atol=1e-6
    )


def test_blocks_fetch_only_sampled_profiles_above_broadcast_limit(spark, monkeypatch):
    movies_df = spark.range(6000).selectExpr(
        "id AS movie_id", "concat('A', id % 70, '|B', id % 71) AS genres"
    )
    ratings_df = spark.range(200).selectExpr(
        "if(id < 80, 0, id % 30) AS user_id", "id * 7 AS movie_id", "4D AS rating"
    )
    train = RatingSet.of(ratings_df)
    catalog = Catalog(movies_df)
    variants = [HybridSettings(2, 2, 0.05, "bpr")]
    broadcast_params = sorted(
        HybridModel(train, catalog, variants).parameters().collect()
    )
    profile_counts = []

    def spy_fit_blocks(training, *args):
        per_block = training.rows.filter("user_id IS NULL").groupBy("block")
        profile_counts.extend(per_block.agg(F.count_distinct("profile")).collect())
        return fit_blocks(training, *args)

    monkeypatch.setattr(hybrid, "fit_blocks", spy_fit_blocks)
    with configured(spark, {BROADCAST_BYTES_KEY: 100_000, GROUP_ROWS_KEY: 300}):
        assert (
            sorted(HybridModel(train, catalog, variants).parameters().collect())
            == broadcast_params
        )
    assert max(count for _, count in profile_counts) < 70 * 71 / 8


def test_negatives_are_sampled_uniformly_from_unrated_movies_only():
    sizes = np.array([1, 3, 1, 2, 1])
    rated_counts = np.array([[1, 0, 0, 2, 0], [0, 2, 1, 0, 1], [1, 3, 1, 2, 1]])
    table = pa.table(
        {
            "profile": range(5),
            "movies": sizes,
            "key": range(5),
            "feature": list("abcde"),
            "weight": sizes,
        }
    )
    history = RatedMovies(
        Profiles.of_all(table),
        *np.nonzero(rated_counts),
        rated_counts[rated_counts > 0],
    )
    for user in range(3):
        keys = hash_examples(
            pa.table({"user_id": [user] * 400, "movie_id": range(400)})
        )
        movie_indices = sample_movie_indices(
            keys[:, None], sampling_offsets(42, 0, 100), sizes.sum()
        ).ravel()
        profiles, is_unrated = history.look_up(
            np.full(len(movie_indices), user), movie_indices
        )
        sample_counts = np.bincount(profiles[is_unrated], minlength=len(sizes))
        assert sample_counts == pytest.approx(
            len(movie_indices) * (sizes - rated_counts[user]) / sizes.sum(), rel=0.05
        )


@pytest.mark.parametrize(
    "longest_history", [1000, 4], ids=["whole histories", "split histories"]
)
def test_ranking_losses_recommend_unrated_movies_in_preferred_genre(
    spark, monkeypatch, longest_history
):
    monkeypatch.setattr(layout, "LONGEST_HISTORY", longest_history)
    movies_df = spark.range(60).selectExpr(
        "id AS movie_id", "concat('G', id % 3) AS genres"
    )
    ratings_df = spark.range(900).selectExpr(
        "id % 90 AS user_id", "id DIV 90 * 3 + id % 3 AS movie_id", "4D AS rating"
    )
    variants = [HybridSettings(8, 20, 0.05, loss) for loss in ("bpr", "warp")]
    model = HybridModel(RatingSet.of(ratings_df), Catalog(movies_df), variants)
    recs = model.recommend(build_user_requests(model.known_users(), 5)).collect()
    assert len(recs) == 180
    assert all(
        movie % 3 == row.user_id % 3 and movie >= 30
        for row in recs
        for movie in row.movie_ids
    )


def test_muted_feature_has_no_effect(spark, train):
    movies_df = train.movies.selectExpr(
        "movie_id", "if(movie_id % 2 = 0, 'Saga|Farce', 'Saga') AS genres"
    )
    model = HybridModel(
        train,
        Catalog(movies_df),
        [HybridSettings(epochs=5, muted_feature="genre_Farce")],
    )
    for entries in collect_lists_by_key(
        model.recommend(build_user_requests(model.known_users(), 1000))
    ).values():
        assert len({score for _, score in entries}) <= 1
        assert get_movie_ids(entries) == sorted(get_movie_ids(entries), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("query", [queries.hybrid_fit_bpr, queries.hybrid_fit_warp])
def test_ranking_losses_rank_holdout_movies_above_chance(spark, supplied, query, scale):
    dataset = ReferenceDataset.read(supplied(scale))
    model = ReferenceHybridModel(query(spark, supplied(scale)), dataset)
    vectors = np.array(list(model.movies.values()))
    movie_index = {movie: index for index, movie in enumerate(model.movies)}
    percentile_ranks = []
    for user, movie in dataset.holdout:
        if user in model.users and movie in movie_index:
            scores = vectors[:, 0] + vectors[:, 1:] @ model.users[user][1:]
            percentile_ranks.append(
                0.5 + np.sign(scores[movie_index[movie]] - scores).mean() / 2
            )
    assert mean(percentile_ranks) >= 0.55


def test_calibrated_rmse_is_within_tolerance_of_mean_baseline(spark, supplied):
    rows = queries.hybrid_predict(spark, supplied("sf0.01")).collect()
    dataset = ReferenceDataset.read(supplied("sf0.01"))
    model_rmse = rmse(row.predicted_rating - row.true_rating for row in rows)
    assert model_rmse <= 1.03 * rmse(dataset.mean - row.true_rating for row in rows)


def test_best_grid_search_trial_beats_mean_baseline(spark, supplied):
    inputs = QueryInputs(spark, supplied("sf0.001"))
    train, catalog = inputs.train(), inputs.catalog()
    trials = [
        trial for trial in MODEL_FAMILIES["hybrid"].trials() if trial.components == 16
    ]
    metrics = (
        Evaluator(train, catalog)
        .evaluate(HybridModel(train, catalog, trials), inputs.holdout())
        .collect()
    )
    assert min(row.rmse_value for row in metrics) < metrics[0].mean_rmse


@pytest.mark.parametrize(
    ("movie", "message"),
    [((123456, "A (1990)", "Saga"), "no rating"), ((901, "A", "|"), "no genre")],
)
def test_fit_requires_examples_and_features(spark, train, movie, message):
    with pytest.raises(DataCheckError, match=message):
        HybridModel(train, Catalog(create_df(spark, "movies", [movie])))


def test_rejects_unknown_loss():
    with pytest.raises(ValueError, match="unknown loss"):
        HybridSettings(loss="hinge")
