"""Tests for fallback recommendations, routing and export against a brute-force reference."""

from dataclasses import replace

import pytest

from matinee.models.base import build_user_requests
from matinee.models.cold_start import (
    BLENDED_STRATEGY,
    COVERAGE_STRATEGY,
    ColdStartRanker,
)
from matinee.models.families import fit_router
from matinee.models.popularity import BlendSettings
from matinee.models.router import EMPTY, INJECTED, PERSONALIZED, RoutingSettings
from matinee.operators.catalog import Catalog
from matinee.operators.lists import recommendation_column_names
from matinee.operators.ratings import RatingSet
from matinee.plans.export import check_no_rated_movies, export_lists
from matinee.queries import serving
from matinee.validation import DataCheckError
from tests.brute_force import parse_preferences, read_rows
from tests.helpers import (
    assert_same_lists,
    read_csv_rows,
    create_df,
    collect_lists_by_key,
    get_movie_ids,
)
from tests.odd_tables import COMPLETIST, ONLY_WITHDRAWN


@pytest.fixture(scope="module")
def result_of(prepare):
    return prepare(
        serving.infer_hybrid,
        serving.submission_hybrid,
        serving.infer_factor,
        serving.submission_factor,
        serving.infer_knn,
        serving.submission_knn,
        serving.recommendation_sources,
    )


@pytest.fixture(scope="module")
def requests(odd_dir):
    """Return ``{request_id: (user, top_n, preferences)}`` for requests with a non-null user ID."""
    return {
        request_id: (user, 10 if top_n is None else top_n, parse_preferences(genres))
        for request_id, user, top_n, genres, _ in read_rows(odd_dir, "list_requests")
        if user is not None
    }


@pytest.fixture(scope="module", params=["knn", "factor", "hybrid"])
def family(request):
    return request.param


@pytest.fixture(scope="module")
def router(family, train, catalog):
    return fit_router(family, train, catalog)


@pytest.fixture(scope="module")
def expect(router, world):
    """Return a function that computes a request's expected source and list, given its injection flag."""
    strategy = router.model.fallback_strategy
    fallback = (
        world.blended_list if strategy == BLENDED_STRATEGY else world.coverage_list
    )
    personalized_lists = collect_lists_by_key(
        router.model.recommend(build_user_requests(router.model.known_users(), 999))
    )

    def get_expected_response(user, top_n, preferences, should_inject):
        if top_n < 1:
            return EMPTY, []
        if len(world.seen(user)) < 2 or user not in personalized_lists:
            return f"cold_start_fallback:{strategy}", fallback(user, top_n, preferences)
        entries = personalized_lists[user][:top_n]
        injected = (
            should_inject
            and len(world.seen(user)) >= 20
            and world.injected(user, entries, fallback, preferences)
        )
        return (INJECTED, injected) if injected else (PERSONALIZED, entries)

    return get_expected_response


@pytest.mark.parametrize("strategy", [BLENDED_STRATEGY, COVERAGE_STRATEGY])
def test_fallback_lists_match_reference(
    spark, train, catalog, world, requests, strategy
):
    popular_ids = get_movie_ids(world.coverage_list(None, 20))
    request_rows = [
        (key, *request[:2], sorted(request[2]), popular_ids[: key % 7 : 2])
        for key, request in requests.items()
    ]
    schema = "request_id bigint, user_id bigint, top_n int, preferences array<string>, offered array<bigint>"
    reference_fn = (
        world.blended_list if strategy == BLENDED_STRATEGY else world.coverage_list
    )
    expected = {
        key: reference_fn(user, n, set(preferences), offered)
        for key, user, n, preferences, offered in request_rows
        if n > 0
    }
    lists_df = ColdStartRanker(train, catalog).recommend(
        create_df(spark, schema, request_rows), strategy
    )
    assert_same_lists(collect_lists_by_key(lists_df, "request_id"), expected)


def test_constant_ratings_give_every_movie_max_score(train, catalog):
    ratings = RatingSet.of(
        train.rows.selectExpr("user_id", "movie_id", "3.3D AS rating")
    )
    scores_df = ColdStartRanker(ratings, catalog, BlendSettings(0.3, 0.3)).scores
    assert {row.combined_score for row in scores_df.collect()} == {1.0}


@pytest.mark.parametrize("probability", [0, 1])
def test_routes_each_request_to_expected_source(
    inputs, router, requests, expect, probability
):
    responses_df = replace(
        router, settings=RoutingSettings(injection_probability=probability)
    ).answer(inputs.requests())
    expected = {key: expect(*request, probability) for key, request in requests.items()}
    sources = dict(responses_df.select("request_id", "source").collect())
    assert sources == {key: source for key, (source, _) in expected.items()}
    assert_same_lists(
        collect_lists_by_key(responses_df, "request_id"),
        {key: entries for key, (_, entries) in expected.items()},
    )


def test_heavy_user_injection_rate_is_about_30_percent(spark, router):
    requests_df = spark.range(1000).selectExpr(
        "id AS request_id",
        f"{COMPLETIST} AS user_id",
        "3 AS top_n",
        "array('saga') AS preferences",
    )
    assert router.answer(requests_df).filter(
        f"source = '{INJECTED}'"
    ).count() == pytest.approx(300, abs=50)


def test_only_hybrid_falls_back_when_all_rated_movies_are_withdrawn(family, expect):
    assert (expect(ONLY_WITHDRAWN, 10, set(), False)[0] == PERSONALIZED) == (
        family != "hybrid"
    )


def test_inference_job_adds_titles_to_routed_lists(
    result_of, world, family, requests, expect
):
    rows_by_request = {}
    for row in sorted(result_of(getattr(serving, f"infer_{family}")).collect()):
        rows_by_request.setdefault(row.request_id, []).append(row)
    for key, request in requests.items():
        rows = rows_by_request.pop(key, [])
        source, entries = expect(*request, any(row.source == INJECTED for row in rows))
        assert [(row.list_rank, row.movie_id) for row in rows] == list(
            enumerate(get_movie_ids(entries), start=1)
        )
        assert all(
            (row.source, row.is_fallback) == (source, source.startswith("cold"))
            for row in rows
        )
        assert all(
            row.title == world.titles.get(row.movie_id, "(title unavailable)")
            for row in rows
        )
        if family == "knn" and rows:
            assert [row.base_movie_id for row in rows] == (
                get_movie_ids(expect(*request, False)[1]) or [None]
            )
    assert not rows_by_request


def test_export_has_padded_list_for_every_template_row(
    result_of, odd_dir, family, expect
):
    rows = result_of(getattr(serving, f"submission_{family}")).collect()
    assert sorted(row[:2] for row in rows) == read_rows(odd_dir, "target_users")
    assert len({row[1:] for row in rows}) == len({row.user_id for row in rows})
    for row in rows:
        source, entries = expect(
            row.user_id, 10, set(), family != "knn" and row.source == INJECTED
        )
        assert (row.source, *row[-10:]) == (
            source,
            *(get_movie_ids(entries) + [None] * 10)[:10],
        )


def test_csv_export_preserves_template_order(
    inputs, train, catalog, odd_dir, world, tmp_path
):
    router = fit_router("knn", train, catalog, RoutingSettings(injection_probability=0))
    export = export_lists(router, inputs.table("target_users"), str(tmp_path), top_n=3)
    id_rows = read_csv_rows(export.paths["recommendations"])
    title_rows = read_csv_rows(export.paths["recommendation_titles"])
    users = [user for _, user in read_rows(odd_dir, "target_users")]
    assert (
        list(id_rows[0])
        == list(title_rows[0])
        == ["user_id", *recommendation_column_names(3)]
    )
    assert [int(record["user_id"]) for record in id_rows] == users
    assert [record["recommendation1"] for record in title_rows] == [
        movie and world.titles.get(int(movie), f"movieId={movie} (title unavailable)")
        for movie in (record["recommendation1"] for record in id_rows)
    ]
    assert sum(export.lists_per_source.values()) == len(users)
    assert export.empty_cells == dict.fromkeys(
        recommendation_column_names(3), users.count(COMPLETIST)
    )


def test_traffic_is_counted_per_source(result_of, world, requests):
    traffic = {
        row.source: row for row in result_of(serving.recommendation_sources).collect()
    }
    cold_start_requests = [
        (user, top_n)
        for user, top_n, _ in requests.values()
        if top_n > 0 and len(world.seen(user)) < 2
    ]
    entry_count = sum(
        len(world.coverage_list(*request)) for request in cold_start_requests
    )
    assert traffic[f"cold_start_fallback:{COVERAGE_STRATEGY}"][1:] == (
        len(cold_start_requests),
        len(dict(cold_start_requests)),
        entry_count,
    )
    assert sum(row.request_count for row in traffic.values()) == len(requests)


def test_export_validation_rejects_already_rated_movie(spark, train, world):
    user, movie = next(iter(world.ratings))
    with pytest.raises(
        DataCheckError, match=f"user {user} has already rated the listed movie {movie}"
    ):
        check_no_rated_movies(
            create_df(
                spark,
                "user_id bigint, movie_ids array<bigint>",
                [(user, [123456, movie])],
            ),
            train.rows,
        )


def test_rejects_unknown_strategy_and_catalog_without_genres(spark, train, catalog):
    with pytest.raises(ValueError, match="unknown strategy"):
        ColdStartRanker(train, catalog).for_new_user("random", 10)
    with pytest.raises(ValueError, match="genres"):
        ColdStartRanker(train, Catalog(catalog.ids())).movies_for(COVERAGE_STRATEGY)


@pytest.mark.parametrize(
    ("kind", "setting"),
    [
        (RoutingSettings, {"min_history": 0}),
        (RoutingSettings, {"heavy_history": 0}),
        (RoutingSettings, {"injection_probability": 1.1}),
        (BlendSettings, {"prior_quantile": 2}),
        (BlendSettings, {"movie_weight": -0.1}),
        (BlendSettings, {"movie_weight": 0, "genre_weight": 0}),
    ],
)
def test_rejects_invalid_settings(kind, setting):
    with pytest.raises(ValueError, match="must"):
        kind(**setting)
