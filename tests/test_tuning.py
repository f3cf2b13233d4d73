"""Tests for running, saving and resuming a grid search."""

import json
from itertools import product

import pytest

from matinee.evaluation.evaluator import METRICS
from matinee.models.knn import KnnSettings
from matinee.queries import evaluation as queries
from matinee.queries.models import factor_predict
from tests.brute_force import (
    ReferenceDataset,
    get_latest_ratings,
    prediction_metrics,
    read_rows,
)
from tests.helpers import assert_same_lists, collect_lists_by_key, get_movie_ids, rmse

KNN_GRID = list(product((60, 120, 200), (1, 5), ("msd", "cosine", "pearson")))


@pytest.fixture(scope="module")
def result_of(prepare):
    return prepare(
        queries.grid_search_hybrid,
        queries.grid_search_best_results,
        queries.grid_search_factor,
        queries.grid_search_resume,
        queries.grid_search_knn,
        queries.tuned_knn_lists,
    )


@pytest.fixture(scope="module")
def knn_trials(world):
    """Compute brute-force reference metrics for every KNN configuration in the grid."""
    known_user_holdout = {
        pair: rating
        for pair, rating in world.holdout.items()
        if pair[0] in world.by_user
    }
    trials = []
    for settings in (KnnSettings(*params) for params in KNN_GRID):
        recs = {
            user: get_movie_ids(world.knn_list(user, 10, settings))
            for user in {user for user, _ in known_user_holdout}
        }
        trials.append(
            prediction_metrics(world.knn_predictions(known_user_holdout, settings))
            | world.list_metrics(recs)
        )
    return trials


def get_best_trial_index(trials):
    return min(
        range(len(trials)), key=lambda index: round(trials[index]["rmse_value"], 9)
    )


def test_knn_trials_match_brute_force(result_of, knn_trials):
    rows = sorted(result_of(queries.grid_search_knn).collect())
    assert [row[:4] for row in rows] == [
        (index, *params) for index, params in enumerate(KNN_GRID, start=1)
    ]
    for row, expected in zip(rows, knn_trials):
        assert {name: row[name] for name in METRICS} == pytest.approx(expected)
    assert [row.trial_index - 1 for row in rows if row.is_best] == [
        get_best_trial_index(knn_trials)
    ]


def test_first_factor_trial_matches_default_model(result_of):
    rows = sorted(result_of(queries.grid_search_factor).collect())
    assert [row[1:5] for row in rows] == list(
        product((20, 50), (10, 20), (0.002, 0.005), (0.02, 0.05))
    )
    default_rows = result_of(factor_predict).filter("known_user").collect()
    assert rows[0].rmse_value == pytest.approx(
        rmse(row.predicted_rating - row.true_rating for row in default_rows)
    )
    assert len({row.rmse_value for row in rows}) == 16
    assert [row.rmse_value < row.mean_rmse for row in rows if row.is_best] == [True]


def test_hybrid_grid_covers_all_loss_functions(result_of):
    rows = sorted(result_of(queries.grid_search_hybrid).collect())
    grid = product(
        (16, 32, 48, 64),
        (15, 30, 45),
        (0.001, 0.005, 0.01),
        ("warp", "bpr", "logistic"),
    )
    assert [row[1:5] for row in rows] == list(grid)
    assert len({row.rmse_value for row in rows}) == 108
    assert [row.trial_index - 1 for row in rows if row.is_best] == [
        get_best_trial_index(rows)
    ]


def test_loads_best_results_from_saved_files(result_of, knn_trials):
    rows_by_model = {
        row.model_name: row
        for row in result_of(queries.grid_search_best_results).collect()
    }
    assert rows_by_model.keys() == {"knn", "factor", "hybrid"}
    assert rows_by_model["knn"].trial_ndcg == pytest.approx(
        [trial["ndcg_at_k"] for trial in knn_trials[:3]]
    )
    best_settings = KnnSettings(*KNN_GRID[rows_by_model["knn"].best_trial_index - 1])
    assert json.loads(rows_by_model["knn"].best_parameters) == vars(best_settings)
    for row in rows_by_model.values():
        rounded_ndcg = [round(value, 9) for value in row.trial_ndcg]
        assert (row.metric_name, row.trials_run) == ("ndcg_at_k", 3)
        assert row.best_trial_index == rounded_ndcg.index(max(rounded_ndcg)) + 1
        assert row.ndcg_at_k == row.trial_ndcg[row.best_trial_index - 1]


def test_resumed_search_matches_uninterrupted_search(result_of, knn_trials):
    rows = sorted(result_of(queries.grid_search_resume).collect())
    assert [row[:2] for row in rows] == list(enumerate([1] * 3 + [2] * 15, start=1))
    assert [row.rmse_value for row in rows] == pytest.approx(
        [trial["rmse_value"] for trial in knn_trials]
    )
    assert [row.trial_index - 1 for row in rows if row.is_best] == [
        get_best_trial_index(knn_trials)
    ]


def test_tuned_recommendations_use_best_model_refit_on_all_ratings(
    result_of, odd_dir, knn_trials
):
    reference = ReferenceDataset(
        get_latest_ratings(
            read_rows(odd_dir, "ratings") + read_rows(odd_dir, "holdout_ratings")
        ),
        {},
        [],
    )
    best_index = get_best_trial_index(knn_trials)
    users = {
        user
        for _, user in read_rows(odd_dir, "target_users")
        if len(reference.seen(user)) >= 2
    }
    recs_df = result_of(queries.tuned_knn_lists).filter(
        f"trial_index = {best_index + 1}"
    )
    assert_same_lists(
        collect_lists_by_key(recs_df),
        {
            user: reference.knn_list(user, 10, KnnSettings(*KNN_GRID[best_index]))
            for user in users
        },
    )
