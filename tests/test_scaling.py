"""Tests for the scalability and fault tolerance of query plans and model fitting."""

import re
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from matinee.evaluation.evaluator import Evaluator
from matinee.models import layout, totals
from matinee.models.base import build_user_requests
from matinee.models.cold_start import (
    COVERAGE_STRATEGY,
    ColdStartRanker,
    favourite_genres,
)
from matinee.models.factor import FactorModel, FactorSettings
from matinee.models.families import MODEL_FAMILIES
from matinee.models.knn import KnnModel
from matinee.operators.cleaning import clean_ratings
from matinee.operators.lists import audit_lists, lookup_list_titles
from matinee.operators.ratings import get_latest_ratings
from matinee.operators.similarity import item_similarity
from matinee.operators.skew import salted_join, with_group_stats
from matinee.queries import metrics, serving
from matinee.queries.inputs import SERVED_LIST_KEYS
from matinee.session import (
    BROADCAST_BYTES_KEY,
    GROUP_ROWS_KEY,
    broadcast_if_small,
    get_parallelism,
)
from matinee.streaming.ratings import CleanRatingStream
from tests.faults import losing_shuffle_outputs
from tests.helpers import configured
from tests.odd_tables import COMPLETIST

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}

MOVIE_JOINS = {
    "cleaning": lambda inputs, train, catalog: clean_ratings(
        inputs.table("ratings_raw"), catalog.movies
    ),
    "genres": lambda inputs, train, catalog: favourite_genres(train.rows, catalog),
    "titles": lambda inputs, train, catalog: lookup_list_titles(
        inputs.served_lists(), SERVED_LIST_KEYS, catalog
    ),
    "audit": lambda inputs, train, catalog: audit_lists(
        inputs.served_lists(), SERVED_LIST_KEYS, train.rows, catalog
    ),
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_rating_deduplication_partially_aggregates_before_single_shuffle(
    inputs, plan_of
):
    post_shuffle_plan, pre_shuffle_plan = plan_of(
        get_latest_ratings(inputs.table("ratings"))
    ).split("Exchange")
    assert "partial_max" in pre_shuffle_plan
    assert "Window" not in post_shuffle_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(metrics.rating_accuracy(spark, odd_dir), "formatted")
    assert "GreaterThanOrEqual(true_rating,0.0)" in plan
    assert "user_id" not in plan


def test_long_lists_are_truncated_before_shuffle(inputs, plan_of):
    assert "WindowGroupLimit" in plan_of(inputs.served_lists()).split("Exchange")[1]


def test_item_similarity_avoids_self_join(train, plan_of):
    plan = plan_of(item_similarity(train, ["msd"]))
    assert "Join" not in plan
    assert plan.count("Exchange") == 1


def test_table_above_threshold_is_not_broadcast(spark, train, plan_of):
    def get_join_plan():
        return plan_of(
            train.rows.join(
                broadcast_if_small(train.movies, train.movie_count), "movie_id"
            )
        )

    assert "BroadcastHashJoin" in get_join_plan()
    with configured(spark, {BROADCAST_BYTES_KEY: 100}):
        assert "Broadcast" not in get_join_plan()


@pytest.mark.parametrize("name", MOVIE_JOINS)
def test_movie_join_is_broadcast_if_small_and_salted_otherwise(
    spark, inputs, train, catalog, plan_of, name
):
    with configured(spark, NO_AUTOMATIC_BROADCAST):
        broadcast_join_df = MOVIE_JOINS[name](inputs, train, catalog)
        assert "BroadcastHashJoin [movie_id" in plan_of(broadcast_join_df)
        with configured(spark, {BROADCAST_BYTES_KEY: 10, GROUP_ROWS_KEY: 2}):
            salted_join_df = MOVIE_JOINS[name](inputs, train, catalog)
        plan = plan_of(salted_join_df)
    assert (
        re.search(r"SortMergeJoin \[movie_id#\d+L, _salt", plan)
        and "Broadcast" not in plan
    )
    assert sorted(salted_join_df.collect()) == sorted(broadcast_join_df.collect())


def test_stream_static_join_is_salted(spark, inputs, catalog, tmp_path, capsys):
    with configured(spark, NO_AUTOMATIC_BROADCAST | {BROADCAST_BYTES_KEY: 100}):
        job = CleanRatingStream(spark, str(tmp_path), catalog.movies)
        query = job.start(inputs.as_stream("ratings_raw", batches=1))
        query.awaitTermination()
    query.explain()
    assert re.search(r"SortMergeJoin \[movie_id#\d+L, _salt", capsys.readouterr().out)
    assert (
        job.result().count()
        == clean_ratings(inputs.table("ratings_raw"), catalog.movies).count()
    )


def test_shared_fallback_list_join_is_salted(inputs, train, catalog, plan_of):
    lists_df = ColdStartRanker(train, catalog).recommend(
        inputs.requests(), COVERAGE_STRATEGY
    )
    assert re.search(r"SortMergeJoin \[case#\d+, _salt", plan_of(lists_df))


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, -1, id) AS key")
    agg_exprs = [F.count("*").alias("size")]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for joined_df in (
            with_group_stats(skewed_df, ["key"], agg_exprs, ["id"]),
            salted_join(
                skewed_df, skewed_df.groupBy("key").agg(*agg_exprs), ["key"], ["id"]
            ),
        ):
            result = joined_df.select(
                "size", F.spark_partition_id().alias("task")
            ).collect()
            assert Counter(row.size for row in result) == {2000: 2000, 1: 1000}
            assert max(Counter(row.task for row in result).values()) < 800


def test_cache_eviction_does_not_change_model_parameters(spark, train, monkeypatch):
    def fit():
        return sorted(
            FactorModel(train, [FactorSettings(epochs=4)]).parameters().collect()
        )

    def release_and_clear_cache(pass_totals):
        original_release(pass_totals)
        spark.catalog.clearCache()

    expected = fit()
    original_release = totals.Totals.release
    monkeypatch.setattr(totals.Totals, "release", release_and_clear_cache)
    assert fit() == expected


def test_shuffle_output_loss_does_not_change_recommendations(spark, odd_dir, prepare):
    expected = prepare()(serving.infer_knn).drop("score").collect()
    with losing_shuffle_outputs(spark) as retries:
        actual = serving.infer_knn(spark, odd_dir).drop("score").collect()
    assert retries
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(
    ("longest_history", "limits"), [(20, {}), (3, {BROADCAST_BYTES_KEY: 4000})]
)
def test_splitting_long_history_across_blocks_preserves_model_parameters(
    spark, train, monkeypatch, longest_history, limits
):
    def fit():
        model = FactorModel(train, [FactorSettings(epochs=3, learning_rate=0.05)])
        assert (
            model.recommend(build_user_requests(model.known_users()))
            .filter(f"user_id = {COMPLETIST}")
            .first()
            .movie_ids
            == []
        )
        return sorted(model.parameters().collect())

    expected = fit()
    monkeypatch.setattr(layout, "LONGEST_HISTORY", longest_history)
    blocks_df = layout.BlockLayout.of(train, 1000).assign(train.rows)
    assert (
        blocks_df.filter(f"user_id = {COMPLETIST}").select("block").distinct().count()
        >= 5
    )

    monkeypatch.setattr(layout, "_BLOCK_MULTIPLE", 11)
    with configured(spark, limits):
        actual = fit()
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert_allclose(
        *([[row.bias, *row.factors] for row in rows] for rows in (actual, expected)),
        rtol=0,
        atol=1e-6,
    )


def test_tree_aggregation_matches_flat_aggregation(spark, train, monkeypatch):
    def fit_biases():
        parameters_df = FactorModel(train, [FactorSettings(epochs=2)]).parameters()
        return dict(parameters_df.select(F.concat("kind", "id"), "bias").collect())

    expected = fit_biases()
    monkeypatch.setattr(totals, "_FAN_IN", 2)
    with configured(spark, {BROADCAST_BYTES_KEY: 20_000}):
        assert fit_biases() == pytest.approx(expected, abs=1e-7)


def test_knn_scoring_stays_parallel_with_few_users(spark, train):
    lists_df = KnnModel(train).recommend(build_user_requests(train.rows))
    assert (
        len(set(lists_df.select(F.spark_partition_id()).collect()))
        > min(get_parallelism(spark), 8) / 2
    )


@pytest.mark.parametrize("name", MODEL_FAMILIES)
def test_shared_precomputation_and_prepared_holdout_preserve_metrics(
    inputs, train, catalog, name
):
    family = MODEL_FAMILIES[name]
    evaluator = Evaluator(train, catalog)
    trials = [
        replace(trial, epochs=2) if hasattr(trial, "epochs") else trial
        for trial in family.trials()[:2]
    ]
    expected_df = evaluator.evaluate(
        family.fit(train, catalog, trials[1:]), inputs.holdout()
    )
    model = family.fit(
        train, catalog, trials[1:], **family.groundwork(train, catalog, trials)
    )
    actual_df = evaluator.evaluate(
        model, evaluator.prepare(inputs.holdout(), partial(family.usable, catalog))
    )
    assert actual_df.first().asDict() == pytest.approx(
        expected_df.first().asDict(), abs=1e-12
    )
