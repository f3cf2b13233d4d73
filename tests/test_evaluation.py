"""End-to-end tests for model evaluation, model and routing comparisons, and feature ablation."""

import pytest
from pyspark.sql import functions as F
from matinee.evaluation.evaluator import METRICS, Evaluator
from matinee.evaluation.prediction_metrics import PREDICTION_METRICS
from matinee.functions.numeric import deterministic_uniform
from matinee.models.base import Recommender
from matinee.models.cold_start import BLENDED_STRATEGY, ColdStartRanker
from matinee.models.hybrid import HybridModel
from matinee.models.hybrid_block import HybridSettings
from matinee.models.router import Router, RoutingSettings
from matinee.queries import evaluation as queries
from matinee.queries import models
from matinee.queries.ratings import cold_cohort_split
from tests.brute_force import ReferenceDataset, mean, prediction_metrics, read_rows
from tests.helpers import collect_lists_by_key, get_movie_ids, rmse


@pytest.fixture(scope="module")
def result_of(prepare):
    return prepare(
        queries.feature_influence,
        queries.model_comparison,
        queries.routing_comparison,
        queries.evaluate_hybrid,
        queries.evaluate_factor,
        queries.evaluate_knn,
        queries.routing_delta,
        queries.evaluate_knn_unrouted,
        models.hybrid_predict,
        models.hybrid_top_n,
        models.factor_predict,
        models.factor_top_n,
        cold_cohort_split,
    )


def knn_metrics(reference, holdout, injected_users=None):
    """Compute the expected KNN metrics, with routing if `injected_users` is given (even if it is empty)."""

    def get_recommendations(user):
        if injected_users is not None and len(reference.seen(user)) < 2:
            return reference.coverage_list(user)
        entries = reference.knn_list(user)
        should_inject = (
            user in (injected_users or ()) and len(reference.seen(user)) >= 20
        )
        return (
            should_inject and reference.injected(user, entries, reference.coverage_list)
        ) or entries

    recommendations = {
        user: get_movie_ids(get_recommendations(user))
        for user in {user for user, _ in holdout}
    }
    return prediction_metrics(
        reference.knn_predictions(holdout)
    ) | reference.list_metrics(recommendations)


def filter_holdout_to_known_users(reference):
    return {
        pair: rating
        for pair, rating in reference.holdout.items()
        if pair[0] in reference.by_user
    }


def extract_metrics(row):
    return {name: row[name] for name in METRICS}


def test_unrouted_evaluation_matches_brute_force(result_of, world):
    row = result_of(queries.evaluate_knn_unrouted).first()
    known_holdout = filter_holdout_to_known_users(world)
    assert (row.scored_rows, row.list_users) == (
        len(known_holdout),
        len({user for user, _ in known_holdout}),
    )
    assert extract_metrics(row) == pytest.approx(knn_metrics(world, known_holdout))


def test_routed_evaluation_matches_brute_force(result_of, inputs, world):
    row = result_of(queries.evaluate_knn).first()
    users = {user for user, _ in world.holdout}
    sampled_users = {
        row.user_id
        for row in inputs.holdout()
        .filter(deterministic_uniform(42, "injection", "user_id") < 0.3)
        .collect()
    }
    assert row[:3] == (
        len(world.holdout),
        len(users),
        sum(len(world.seen(user)) < 2 for user in users),
    )
    assert extract_metrics(row) == pytest.approx(
        knn_metrics(world, world.holdout, sampled_users)
    )


@pytest.mark.parametrize("family", ["factor", "hybrid"])
def test_latent_models_are_evaluated_on_their_own_predictions(result_of, world, family):
    metrics_row = result_of(getattr(queries, f"evaluate_{family}")).first()
    predictions = result_of(getattr(models, f"{family}_predict")).collect()
    score_col = "predicted_score" if family == "hybrid" else "predicted_rating"
    expected = prediction_metrics(
        [(*row[:3], row.predicted_rating, row[score_col]) for row in predictions]
    )
    assert {name: metrics_row[name] for name in expected} == pytest.approx(expected)
    assert metrics_row[:2] == (
        len(predictions),
        len({user for user, _ in world.holdout}),
    )
    assert metrics_row.mean_rmse == pytest.approx(
        rmse(world.mean - row.true_rating for row in predictions)
    )


def test_routing_deltas_match_brute_force(result_of, world):
    rows = result_of(queries.routing_delta).collect()
    known_holdout = filter_holdout_to_known_users(world)
    columns = {
        name: {row.metric_name: row[name] for row in rows} for name in rows[0].asDict()
    }
    assert columns["normal_value"] == pytest.approx(knn_metrics(world, known_holdout))
    assert columns["routed_value"] == pytest.approx(
        knn_metrics(world, known_holdout, world.by_user)
    )
    assert columns["routed_with_cold_value"] == pytest.approx(
        knn_metrics(world, world.holdout, world.by_user)
    )
    assert [columns["delta"][name] for name in PREDICTION_METRICS] == [0] * 5


def test_routing_comparison_excludes_cold_cohort_from_training(result_of, odd_dir):
    split_rows = result_of(cold_cohort_split).collect()
    train, known_holdout, cold_holdout = (
        {row[:2]: row.rating for row in split_rows if row.split == name}
        for name in ("train", "validation_known", "validation_cold")
    )
    reference = ReferenceDataset(
        train, known_holdout | cold_holdout, read_rows(odd_dir, "movies")
    )
    rows = {row[:2]: row for row in result_of(queries.routing_comparison).collect()}
    modes = {
        "normal_known_only": (known_holdout, None),
        "routed_known_only": (known_holdout, ()),
        "routed_known_plus_cold": (known_holdout | cold_holdout, ()),
    }
    assert len(rows) == 6
    for mode, (holdout, injected_users) in modes.items():
        assert (
            rows["knn", mode].validation_rows
            == rows["factor", mode].validation_rows
            == len(holdout)
        )
        assert extract_metrics(rows["knn", mode]) == pytest.approx(
            knn_metrics(reference, holdout, injected_users)
        )


def test_model_comparison_evaluates_each_model_on_its_own_recommendations(
    result_of, world
):
    rows = {
        row.model_name: row for row in result_of(queries.model_comparison).collect()
    }
    assert extract_metrics(rows["knn"]) == pytest.approx(
        knn_metrics(world, filter_holdout_to_known_users(world))
    )
    assert mean(row.aggregate_score for row in rows.values()) == pytest.approx(0.5)
    for name, query in {
        "factor": models.factor_top_n,
        "hybrid": models.hybrid_top_n,
    }.items():
        recommendations = collect_lists_by_key(result_of(query))
        expected = world.list_metrics(
            {
                user: get_movie_ids(recommendations[user])
                for user, _ in world.holdout
                if user in recommendations
            }
        )
        assert {metric: rows[name][metric] for metric in expected} == pytest.approx(
            expected
        )


def test_feature_influence_is_rmse_change_after_ablation(
    result_of, inputs, train, catalog, world
):
    rows = sorted(
        result_of(queries.feature_influence).collect(),
        key=lambda row: row.influence_rank,
    )
    feature_names = {
        f"genre_{genre}" for genres in world.pieces.values() for genre in genres
    } | {"release_year"}
    assert {row.feature_name for row in rows} == feature_names
    assert rows == sorted(
        rows, key=lambda row: (-row.influence_score, row.feature_name)
    )
    assert (rows[0].influence_direction, rows[-1].influence_direction) == (
        "positive",
        "negative",
    )

    variants = [
        HybridSettings(loss="bpr", muted_feature=name)
        for name in (None, rows[0].feature_name)
    ]
    metrics_df = Evaluator(train, catalog).evaluate(
        HybridModel(train, catalog, variants), inputs.holdout()
    )
    baseline_rmse, ablated_rmse = (
        row.rmse_value for row in sorted(metrics_df.collect())
    )
    assert rows[0][2:5] == pytest.approx(
        (baseline_rmse, ablated_rmse, ablated_rmse - baseline_rmse)
    )


class OneMovieModel(Recommender):
    """Custom recommender that predicts 4 for every user-movie pair and recommends the same movie to all users."""

    variants = ("only",)
    fallback_strategy = BLENDED_STRATEGY

    def __init__(self, ratings):
        self.ratings = ratings

    def known_users(self):
        return self.ratings.rows.select("user_id").distinct()

    def predict(self, pairs_df):
        return self.per_variant(pairs_df).withColumns(
            {"predicted_rating": F.lit(4.0), "predicted_score": F.lit(0.0)}
        )

    def recommend(self, users_df):
        return self.per_variant(
            users_df.selectExpr(
                "user_id", "array(901L) AS movie_ids", "array(1D) AS scores"
            )
        )


def test_custom_model_can_be_routed_and_evaluated(inputs, train, catalog, world):
    router = Router(
        OneMovieModel(train),
        ColdStartRanker(train, catalog),
        RoutingSettings(injection_probability=0),
    )
    row = Evaluator(train, catalog).evaluate_routed(router, inputs.holdout()).first()
    users = {user for user, _ in world.holdout}
    recommendations = {
        user: (
            [901]
            if len(world.seen(user)) > 1
            else get_movie_ids(world.blended_list(user))
        )
        for user in users
    }
    predictions = [(*pair, rating, 4, 0) for pair, rating in world.holdout.items()]
    assert extract_metrics(row) == pytest.approx(
        prediction_metrics(predictions) | world.list_metrics(recommendations)
    )


def test_empty_holdout_returns_all_zero_metrics(inputs, train, catalog):
    assert set(
        Evaluator(train, catalog)
        .evaluate(OneMovieModel(train), inputs.holdout().limit(0))
        .first()
    ) == {0}
