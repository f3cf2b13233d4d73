"""Tests that an empty ratings table produces no recommendations and all-zero metrics."""

import pytest

from matinee.queries import cold_start, evaluation, models, ratings
from matinee.validation import DataCheckError
from tests import odd_tables


@pytest.fixture(scope="module")
def unrated_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("unrated")
    odd_tables.write(odd_tables.generate_tables() | {"ratings": []}, data_dir)
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        models.knn_predict,
        models.knn_top_n,
        models.factor_predict,
        models.bias_baseline,
        cold_start.cold_start_preferred,
    ],
)
def test_query_returns_no_rows(spark, unrated_dir, query):
    assert query(spark, unrated_dir).collect() == []


def test_every_metric_is_zero(spark, unrated_dir):
    assert set(evaluation.evaluate_knn(spark, unrated_dir).first()) == {0}


def test_interaction_matrix_rejects_empty_ratings(spark, unrated_dir):
    with pytest.raises(DataCheckError, match="no rating"):
        ratings.interaction_matrix(spark, unrated_dir)
