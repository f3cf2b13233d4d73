"""Tests for the memory usage, disk usage and driver result size of model training and searches."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from matinee.models import knn, latent, layout, totals, training
from matinee.models.base import build_user_requests
from matinee.models.factor import FactorModel, FactorSettings
from matinee.models.families import MODEL_FAMILIES
from matinee.models.hybrid import HybridModel
from matinee.models.hybrid_block import HybridSettings
from matinee.models.shards import MovieShards, replicate_across_shards
from matinee.operators import similarity
from matinee.operators.ratings import RatingSet
from matinee.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, get_core_count
from tests.helpers import configured


@pytest.fixture
def room_for_one_measure(spark, train, monkeypatch):
    """Set the broadcast limit to fit one similarity measure, and fail the test if the model is sharded."""
    monkeypatch.setattr(
        knn.ShardMap, "of", lambda *_: pytest.fail("the model was cut into shards")
    )
    with configured(spark, {BROADCAST_BYTES_KEY: 24 * train.movie_count**2}):
        yield


def test_broadcast_model_is_compressed_on_disk(spark):
    shards = MovieShards(
        spark.range(1), 1, lambda _: (np.eye(500), np.empty(0), None), 0
    )
    assert os.path.getsize(shards._broadcast._path) < np.eye(500).nbytes / 10
    np.testing.assert_equal(shards._broadcast.value, (np.eye(500), np.empty(0), None))


def test_runs_over_memory_budget_train_sequentially_with_same_results(
    train, catalog, monkeypatch
):
    def fit_params():
        variants = [
            HybridSettings(4, 10, loss="bpr"),
            HybridSettings(3, 4),
            HybridSettings(4, 5, loss="bpr"),
        ]
        return sorted(HybridModel(train, catalog, variants).parameters().collect())

    def spy_add_reports(state_df, *args):
        cached_run_counts.append(
            state_df.filter("run >= 0").select("run").distinct().count()
        )
        return original_add_reports(state_df, *args)

    expected = fit_params()
    cached_run_counts = []
    original_add_reports = training.add_reports
    monkeypatch.setattr(training, "_STATE_BYTES_PER_CORE", 1)
    monkeypatch.setattr(training, "add_reports", spy_add_reports)
    assert fit_params() == expected
    assert cached_run_counts == [1, 1, 1]


def test_resumed_search_batches_trials_by_similarity_measure():
    family = MODEL_FAMILIES["knn"]
    batches = family.batches(
        dict(enumerate(family.trials()[3:], start=4)), family.trials_at_once
    )
    assert [list(batch) for batch in batches] == [
        list(range(start, 19, 3)) for start in (4, 5, 6)
    ]


def test_shard_replication_does_not_grow_with_shuffle_partitions(spark):
    def count_users(batches, shard):
        yield pa.record_batch({"users": [sum(batch.num_rows for batch in batches)]})

    spark = spark.newSession()
    users_df = replicate_across_shards(spark.range(1000).toDF("user_id"), 2)
    with configured(spark, {"spark.sql.shuffle.partitions": 8 * get_core_count(spark)}):
        shards = MovieShards(
            spark.range(2).selectExpr("int(id) AS shard"), 2, len, 1000
        )
        replicas = (
            shards.only([0, 1]).apply(users_df, count_users, "users bigint").collect()
        )
    assert sum(row.users for row in replicas) == 2000
    assert len(replicas) <= get_core_count(spark) + 1


def test_search_over_many_users_stores_one_run_per_batch(spark, train):
    family = MODEL_FAMILIES["hybrid"]
    assert family.batch_size(train) == 27
    with configured(spark, {GROUP_ROWS_KEY: 1}):
        batches = family.batches(
            dict(enumerate(family.trials())), family.batch_size(train)
        )
    assert sorted(index for batch in batches for index in batch) == list(range(108))
    assert [[trial.epochs for trial in batch.values()] for batch in batches] == [
        [15, 30, 45]
    ] * 36


@pytest.fixture
def collected_bytes(monkeypatch):
    """Record the size in bytes of the reports collected to the driver in each training pass."""
    sizes = []
    original_broadcast_totals = totals.BroadcastTotals

    def spy_broadcast_totals(blocks, reports_df):
        sizes.append(reports_df.toArrow().nbytes)
        return original_broadcast_totals(blocks, reports_df)

    monkeypatch.setattr(totals, "BroadcastTotals", spy_broadcast_totals)
    return sizes


def test_block_reports_are_aggregated_before_collect(
    spark, monkeypatch, collected_bytes
):
    df = spark.range(40_000).selectExpr(
        "id DIV 100 AS user_id", "id % 1000 AS movie_id", "hash(id) & 3 AS rating"
    )
    ratings, fitted_params = RatingSet.of(df), []
    for block_multiple in (8, 72):
        monkeypatch.setattr(layout, "_BLOCK_MULTIPLE", block_multiple)
        params_df = FactorModel(ratings, [FactorSettings(epochs=1)]).parameters()
        fitted_params.append(
            [[row.bias, *row.factors] for row in sorted(params_df.collect())]
        )
    assert collected_bytes[-1] < 250 * ratings.movie_count
    np.testing.assert_allclose(*fitted_params, rtol=0, atol=1e-6)


def test_large_catalog_is_partitioned_across_tasks(spark, monkeypatch):
    def build_candidates_with_row_limit(table, text_ties):
        if table.num_rows > 2**16:
            raise MemoryError("a task got the whole catalogue")
        return original_candidates(table, text_ties)

    original_candidates = latent._candidates
    monkeypatch.setattr(latent, "_candidates", build_candidates_with_row_limit)
    users_df = spark.range(2).selectExpr(
        "0 AS variant", "id AS user_id", "0D AS bias", "array(3D * id - 1) AS factors"
    )
    movies_df = spark.range(70_000).selectExpr(
        "0 AS variant", "id AS movie_id", "0D AS bias", "array(id / 8) AS factors"
    )
    seen_df = users_df.selectExpr("user_id", "1L AS movie_id")
    recs_df = latent.LatentSpace(
        users_df, movies_df, seen_df, 2, 70_000, [2]
    ).recommend(build_user_requests(users_df, 2))
    assert dict(recs_df.select("user_id", "movie_ids").collect()) == {
        0: [0, 2],
        1: [69_999, 69_998],
    }


def test_total_bytes_collected_to_driver_stay_within_broadcast_limit(
    spark, train, collected_bytes
):
    def fit_params():
        return sorted(
            FactorModel(train, [FactorSettings(epochs=3)]).parameters().collect()
        )

    broadcast_limit = 200 * train.movie_count
    with configured(spark, {BROADCAST_BYTES_KEY: broadcast_limit}):
        params_with_limit = fit_params()
    assert sum(collected_bytes) <= broadcast_limit
    assert params_with_limit == fit_params()


def test_tile_multiplication_peak_memory_is_under_twice_input_size():
    user_ids, positions = np.divmod(np.random.default_rng(0).permutation(1_000_000), 10)
    side = np.where(positions < 5, -1, 1).astype(np.int8)
    tile_pair = pa.table(
        {
            "user_id": user_ids,
            "movie_id": positions * 50 + user_ids % 50,
            "rating": positions / 2,
            "side": side,
        }
    )
    tracemalloc.start()
    try:
        pairs = similarity._multiply_tiles(tile_pair, ["n", "xy"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * tile_pair.nbytes
    assert pairs["n"].to_pylist() == [2000] * (50 * 25)
    assert all(
        row["xy"] == 500 * (row["left"] // 50) * (row["right"] // 50)
        for row in pairs.to_pylist()
    )
