"""Tests for item similarity and the item-based k-NN model against a brute-force reference."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from matinee.functions import arrays
from matinee.functions.numeric import PREDICTED_RATING_SCALE, deterministic_uniform
from matinee.models import neighbor_weights
from matinee.models.base import build_user_requests
from matinee.models.knn import KnnModel, KnnSettings
from matinee.models.neighbor_scoring import NeighborScorer
from matinee.operators import similarity
from matinee.operators.rater_sketch import estimate_item_similarity
from matinee.operators.ratings import RatingSet
from matinee.queries.inputs import QueryInputs
from matinee.queries.models import knn_top_n_approx
from matinee.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests.brute_force import ReferenceDataset
from tests.helpers import (
    assert_same_lists,
    configured,
    create_df,
    collect_lists_by_key,
    get_movie_ids,
)
from tests.odd_tables import COMPLETIST, STRANGER

VARIANTS = [
    KnnSettings(),
    KnnSettings(3, 1, "cosine"),
    KnnSettings(5, 2, "pearson"),
    KnnSettings(5, 5, "msd"),
]


@pytest.fixture(
    scope="module",
    params=["broadcast dense", "broadcast sparse", "sharded dense", "sharded sparse"],
)
def model(request, spark, train):
    limits = (
        {BROADCAST_BYTES_KEY: 40_000, GROUP_ROWS_KEY: 250}
        if "sharded" in request.param
        else {}
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            neighbor_weights, "DENSE_SPEEDUP", 0 if "sparse" in request.param else 10**6
        )
        with configured(spark, limits):
            fitted_model = KnnModel(train, VARIANTS)
        yield fitted_model


@pytest.fixture(scope="module")
def supplied_train(spark, supplied):
    return QueryInputs(spark, supplied("sf0.1")).train()


@pytest.mark.parametrize(
    ("group_rows", "dense_speedup", "tile_movies"),
    [(10**6, 0, 2048), (10**6, 10**6, 2048), (50, 10, 2048), (50, 10, 9)],
)
def test_similarities_are_exact_for_every_aggregation_strategy(
    spark, train, world, monkeypatch, group_rows, dense_speedup, tile_movies
):
    monkeypatch.setattr(similarity, "_MAX_TILE_MOVIES", tile_movies)
    monkeypatch.setattr(similarity, "_DENSE_SPEEDUP", dense_speedup)
    monkeypatch.setattr(similarity, "_WORKING_SET", 64)
    with configured(spark, {GROUP_ROWS_KEY: group_rows}):
        pairs = similarity.item_similarity(
            train, list(similarity.SIMILARITY_MEASURES)
        ).collect()
    raters = world.by_movie
    co_raters = {
        (a, b): len(raters[a].keys() & raters[b].keys())
        for a, b in combinations(sorted(raters), 2)
    }
    assert sorted(row[:3] for row in pairs) == [
        (*pair, count) for pair, count in co_raters.items() if count
    ]
    for measure in similarity.SIMILARITY_MEASURES:
        assert [row[measure] for row in pairs] == pytest.approx(
            [world.similarity(*row[:2], measure) for row in pairs]
        )


def test_high_support_pairs_are_estimated_from_sampled_co_ratings(spark, monkeypatch):
    """All users rate movies 0 to 17. Movies 18 and 19 are popular but have few co-raters; movie 20 has few ratings."""
    df = spark.range(21 * 9000).selectExpr(
        "id DIV 21 AS user_id", "id % 21 AS movie_id", "hash(id) & 3 AS rating"
    )
    predicate = "CASE movie_id WHEN 18 THEN user_id < 4520 WHEN 19 THEN user_id > 4490 WHEN 20 THEN user_id < 25 END"
    ratings = RatingSet.of(df.filter(f"coalesce({predicate}, true)"))
    exact = {
        row[:2]: row for row in similarity.item_similarity(ratings, ["msd"]).collect()
    }
    co_rating_count = spark.sparkContext.accumulator(0)
    original_multiply_tiles = similarity._multiply_tiles

    def spy_multiply_tiles(tile_pair, sums):
        pairs = original_multiply_tiles(tile_pair, sums)
        co_rating_count.add(sum(pairs["n"].to_pylist()))
        return pairs

    monkeypatch.setattr(similarity, "_multiply_tiles", spy_multiply_tiles)
    estimates = estimate_item_similarity(ratings, ["msd"], 20).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    assert all(
        row.co_raters == pytest.approx(exact[row[:2]].co_raters, rel=0.25)
        for row in estimates
    )
    assert all(
        row.msd == pytest.approx(exact[row[:2]].msd, abs=0.05) for row in estimates
    )
    assert co_rating_count.value < sum(row.co_raters for row in exact.values()) / 2


def test_sketch_keeps_bottom_k_raters_by_hash(spark, train, world):
    user_hashes = dict(
        train.rows.select(
            "user_id", deterministic_uniform(0, "rater sketch", "user_id")
        ).collect()
    )
    sketches = {
        movie: set(sorted(raters, key=user_hashes.get)[:4])
        for movie, raters in world.by_movie.items()
    }
    expected = {}
    for a, b in combinations(sorted(sketches), 2):
        if (
            sample := (sketches[a] | sketches[b])
            & world.by_movie[a].keys()
            & world.by_movie[b].keys()
        ):
            subset = ReferenceDataset(
                {
                    (user, movie): world.ratings[user, movie]
                    for user in sample
                    for movie in (a, b)
                },
                {},
                [],
            )
            expected[a, b] = pytest.approx(
                (
                    len(sample),
                    *(
                        subset.similarity(a, b, measure)
                        for measure in ("msd", "pearson")
                    ),
                )
            )
    estimates = estimate_item_similarity(
        train, ["msd", "pearson"], 1, sketch_size=4, min_sample=None
    ).collect()
    assert {
        row[:2]: (row.sample, row.msd, row.pearson) for row in estimates
    } == expected


def test_estimated_similarities_meet_error_bounds_on_supplied_data(supplied_train):
    exact_df = similarity.item_similarity(supplied_train, ["msd"]).toDF(
        "movie_a", "movie_b", "true_count", "true_msd"
    )
    estimates_df = estimate_item_similarity(supplied_train, ["msd"], 20)
    recall, min_support, accuracy, sampled_count = (
        exact_df.join(estimates_df, ["movie_a", "movie_b"], "full")
        .selectExpr(
            "avg(int(msd IS NOT NULL)) FILTER (WHERE true_count >= 20)",
            "min(coalesce(true_count, 0)) FILTER (WHERE msd IS NOT NULL)",
            "avg(int(abs(msd - true_msd) <= 0.05 AND abs(co_raters - true_count) <= 0.25 * true_count))",
            "count_if(sample < true_count)",
        )
        .first()
    )
    assert (
        recall >= 0.95
        and min_support >= 10
        and accuracy >= 0.95
        and sampled_count >= 50
    )


def test_constant_ratings_have_zero_correlation_despite_floating_point_error(spark):
    rows = [(user, 1, 3.3) for user in range(7)] + [
        (user, 2, user / 3) for user in range(7)
    ]
    ratings = RatingSet.of(
        create_df(spark, "user_id bigint, movie_id bigint, rating double", rows)
    )
    assert similarity.item_similarity(ratings, ["pearson"]).collect() == [(1, 2, 7, 0)]


def test_predictions_match_brute_force(model, inputs, world):
    rows = model.predict(inputs.holdout()).collect()
    expected = [
        world.knn_estimate(row.user_id, row.movie_id, VARIANTS[row.variant])
        for row in rows
    ]
    assert len(rows) == len(VARIANTS) * len(world.holdout)
    assert [row.predicted_rating for row in rows] == pytest.approx(
        [prediction for prediction, _ in expected]
    )
    assert [row.neighbors_used for row in rows] == [
        neighbor_count for _, neighbor_count in expected
    ]


def test_recommendations_match_brute_force(spark, model, world):
    top_n_by_user = {user: [0, 1, 10, 500][user % 4] for user in world.by_user} | {
        COMPLETIST: 10,
        STRANGER: 10,
    }
    recs_df = model.recommend(
        create_df(spark, "user_id bigint, top_n int", top_n_by_user.items())
    )
    expected = {
        (variant, user): world.knn_list(user, top_n_by_user[user], settings)
        for variant, settings in enumerate(VARIANTS)
        for user in world.by_user
    }
    assert expected[0, COMPLETIST] == []
    assert_same_lists(
        collect_lists_by_key(
            recs_df.selectExpr("*", "(variant, user_id) AS key"), "key"
        ),
        expected,
    )


def test_ratings_are_routed_only_to_shards_containing_neighbors(spark):
    ratings = {
        (user, (7 * user + offset) % 600): 1.0 + (user + offset) % 5
        for user in range(300)
        for offset in range(2)
    }
    train = RatingSet.of(
        create_df(
            spark, "ratings", [(*pair, rating) for pair, rating in ratings.items()]
        )
    )
    with configured(spark, {BROADCAST_BYTES_KEY: 1500}):
        model = KnnModel(train)
    requests_df = build_user_requests(model.known_users(), 3)
    dataset = ReferenceDataset(ratings, {}, [])
    assert model._histories(requests_df).count() < 300 * model._shards.count / 3
    assert_same_lists(
        collect_lists_by_key(model.recommend(requests_df)),
        {user: dataset.knn_list(user, 3) for user in dataset.by_user},
    )


def test_prunes_shards_that_cannot_improve_top_n(spark, monkeypatch):
    """All users rate movie 0, so it has neighbours in every shard."""
    rng = random.Random(0)
    pairs = [
        (user, movie)
        for user in range(250)
        for movie in (0, *rng.sample(range(400), 3))
    ]
    ratings = {pair: rng.randint(2, 10) / 2 for pair in pairs}
    train = RatingSet.of(
        create_df(
            spark, "ratings", [(*pair, rating) for pair, rating in ratings.items()]
        )
    )
    with configured(spark, {BROADCAST_BYTES_KEY: 4000}):
        model = KnnModel(train)
    routed_dfs, original_visit = [], KnnModel._visit
    monkeypatch.setattr(
        KnnModel,
        "_visit",
        lambda self, df, target: routed_dfs.append(df)
        or original_visit(self, df, target),
    )
    requests_df = build_user_requests(model.known_users(), 3)
    dataset = ReferenceDataset(ratings, {}, [])
    assert_same_lists(
        collect_lists_by_key(model.recommend(requests_df)),
        {user: dataset.knn_list(user, 3) for user in dataset.by_user},
    )
    assert (
        sum(df.count() for df in routed_dfs)
        < 0.7 * model._histories(requests_df).count()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_approx_top_n_meets_accuracy_and_recall_thresholds(spark, supplied, scale):
    model = KnnModel(QueryInputs(spark, supplied(scale)).train())
    exact_df = model.recommend(build_user_requests(model.known_users())).selectExpr(
        "user_id", "scores[9] AS last"
    )
    joined_df = knn_top_n_approx(spark, supplied(scale)).join(
        exact_df, "user_id", "full"
    )
    rec_count, user_count, accuracy, recall = joined_df.selectExpr(
        "count(score)",
        "count(DISTINCT user_id)",
        "avg(int(score >= last - 0.05))",
        "avg(int(score >= last - 1e-9))",
    ).first()
    assert rec_count == 10 * user_count
    assert accuracy >= 0.9 and recall >= 0.9


def test_approx_top_n_scores_fraction_of_catalog(spark, supplied):
    train = QueryInputs(spark, supplied("sf0.001")).train()
    dataset = ReferenceDataset.read(supplied("sf0.001"))
    self_pairs_df = train.movies.selectExpr(
        "movie_id", "movie_id", "rating_count", "1D"
    )
    pairs = similarity.item_similarity(train, ["msd"]).union(self_pairs_df).toArrow()
    weights = neighbor_weights.NeighborWeights(
        *neighbor_weights.shard_weights(pairs, ["msd"], 2**30, with_closest=True)
    )
    histories = [
        {"seen": list(history), "ratings": list(history.values())}
        for history in dataset.by_user.values()
    ]
    users = arrays.sort_by_array_length(pa.Table.from_pylist(histories), "seen")
    *_, scored_count = NeighborScorer(
        [KnnSettings()], train.mean, PREDICTED_RATING_SCALE
    ).descend(users, weights, 10)
    assert scored_count < 0.2 * users.num_rows * train.movie_count


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES_KEY: 40_000}], ids=["broadcast", "sharded"]
)
def test_approx_top_n_has_full_length_and_exact_scores(spark, train, world, limits):
    with configured(spark, limits):
        model = KnnModel(train, near_best=True)
    recs = collect_lists_by_key(
        model.recommend(build_user_requests(model.known_users()))
    )
    assert recs.keys() == world.by_user.keys()
    for user, entries in recs.items():
        assert (
            len(set(get_movie_ids(entries)) - world.seen(user).keys())
            == len(entries)
            == len(world.knn_list(user))
        )
        assert [score for _, score in entries] == pytest.approx(
            [world.knn_estimate(user, m)[0] for m, _ in entries]
        )


@pytest.mark.parametrize(
    "setting", [{"neighbors": 0}, {"min_neighbors": 0}, {"similarity": "jaccard"}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        KnnSettings(**setting)
