"""Tests for metrics against hand-computed values, and for parity between broadcast and join-based list metrics."""

import math

import pytest

from matinee.evaluation.evaluator import Evaluator
from matinee.evaluation.list_metrics import LIST_METRICS, GenreVectorSpace
from matinee.evaluation.prediction_metrics import (
    MetricSettings,
    compute_error_metrics,
    compute_ranking_metrics,
)
from matinee.models.calibration import calibrate, fit_calibration
from matinee.operators.catalog import Catalog
from matinee.operators.ratings import RatingSet
from matinee.session import BROADCAST_BYTES_KEY
from tests.helpers import assert_same_table, configured, create_df

PREDICTIONS_SCHEMA = "model string, user_id bigint, movie_id bigint, true_rating double, predicted_rating double, predicted_score double"


def test_error_metrics_average_over_rows(spark):
    rows = [
        ("m", 1, 1, 2, 5, 0),
        ("m", 1, 2, 3, 3, 0),
        ("m", 1, 3, 3, 3, 0),
        ("m", 2, 1, 5, 1, 0),
    ]
    assert compute_error_metrics(
        create_df(spark, PREDICTIONS_SCHEMA, rows), []
    ).collect() == [(4, 2.5, 1.75)]


def test_ranking_metrics_order_by_score_and_average_over_users(spark):
    rows = [
        ("m", 1, 1, 2, 1, 9),
        ("m", 1, 2, 4, 2, 8),
        ("m", 1, 3, 5, 3, 8),
        ("m", 2, 1, 3, 1, 1),
    ]
    metrics = compute_ranking_metrics(
        create_df(spark, PREDICTIONS_SCHEMA, rows), [], MetricSettings(list_size=2)
    ).first()
    first_user_ndcg = (1 / math.log2(3)) / (3 + 1 / math.log2(3))
    assert metrics == pytest.approx((2, 0.25, 0.25, first_user_ndcg / 2))


def test_relevance_threshold_controls_hits_and_gains(spark):
    predictions_df = create_df(spark, PREDICTIONS_SCHEMA, [("m", 1, 1, 3, 3, 3)])
    assert compute_ranking_metrics(
        predictions_df, [], MetricSettings(4, relevance_threshold=3)
    ).collect() == [(1, 0.25, 1, 1)]


def test_calibration_clips_ratings_and_predicts_mean_for_constant_scores(spark):
    rows = [
        ("line", 1, 1, 0, 0, 10),
        ("line", 1, 2, 4, 0, 30),
        ("flat", 1, 1, 1, 0, 7),
        ("flat", 1, 2, 4, 0, 7),
    ]
    scored_df = create_df(spark, PREDICTIONS_SCHEMA, rows)
    calibrated_df = calibrate(
        scored_df, fit_calibration(scored_df, ["model"]), ["model"]
    ).orderBy("model", "movie_id")
    assert [row.predicted_rating for row in calibrated_df.collect()] == pytest.approx(
        [2.5, 2.5, 0.5, 4]
    )


def test_list_metrics_support_genre_indicator_columns(spark):
    indicators = [(1, 1, 0), (2, 1, 1), (3, 0, 1)]
    movies_df = create_df(
        spark,
        "movie_id int, genre_Saga int, `genre_(no genres listed)` int",
        indicators,
    )
    ratings_df = create_df(
        spark,
        "user_id int, movie_id int, rating double",
        [(7, 1, 4), (8, 1, 4), (8, 2, 4), (8, 9, 4)],
    )
    lists_df = create_df(
        spark,
        "model string, user_id bigint, movie_ids array<bigint>",
        [("m", 7, [2, 3]), ("m", 9, [1])],
    )
    metrics_df = Evaluator(RatingSet.of(ratings_df), Catalog(movies_df)).measure_lists(
        lists_df, ["model"]
    )
    cosine = 0.5**0.5
    distance = (1 - cosine + 1) / 2
    expected = 5 / 3, 1 - cosine, 2 / 3, cosine, distance, distance
    assert metrics_df.select(*LIST_METRICS).first() == pytest.approx(expected)


@pytest.mark.parametrize("tfidf", [False, True])
def test_list_metrics_match_for_joined_and_broadcast_vectors(
    spark, inputs, train, tfidf
):
    def compute_metrics():
        return (
            GenreVectorSpace(inputs.catalog(tfidf))
            .metrics(inputs.served_lists(), ["model_name"], train.rows)
            .toArrow()
        )

    with configured(spark, {BROADCAST_BYTES_KEY: 1}):
        join_metrics = compute_metrics()
    assert_same_table(join_metrics, compute_metrics())


def test_rejects_non_positive_list_size_and_missing_columns(spark):
    with pytest.raises(ValueError, match="list_size"):
        MetricSettings(list_size=0)
    with pytest.raises(ValueError, match="predicted_score, true_rating"):
        compute_ranking_metrics(spark.range(1), [])
