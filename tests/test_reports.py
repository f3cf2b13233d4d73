"""Tests for reports and streams on edge-case tables against a pure-Python reference, independent of their SQL."""

import copy
import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from matinee.evaluation.evaluator import METRICS
from matinee.queries import (
    cold_start,
    evaluation,
    metrics,
    models,
    ratings,
    serving,
    streams,
)
from tests.brute_force import (
    ReferenceDataset,
    get_latest_ratings,
    mean,
    prediction_metrics,
    parse_preferences,
    read_rows,
)
from tests.helpers import assert_same_lists, collect_lists_by_key, get_movie_ids


@pytest.fixture(scope="module")
def result(prepare):
    get_result = prepare(
        serving.raw_to_submission,
        evaluation.evaluate_and_recommend,
        evaluation.fallback_strategy_comparison,
        streams.stream_fallback_answers,
        models.update_neighbor_model,
        metrics.metric_rank_normalized,
        metrics.model_aggregate_score,
        cold_start.cold_start_genre_spread,
        streams.stream_movie_scores,
        streams.stream_user_history,
        streams.stream_daily_accuracy,
    )
    return lambda query: get_result(query).collect()


@pytest.fixture(scope="module")
def served(odd_dir):
    """Return the top 10 served movies as ``{model: {user: movies}}``."""
    lists = defaultdict(lambda: defaultdict(list))
    for user, model, _, movie in sorted(
        read_rows(odd_dir, "served_lists"), key=lambda row: row[2]
    ):
        lists[model][user] = [*lists[model][user], *([] if movie is None else [movie])][
            :10
        ]
    return dict(lists)


@pytest.fixture(scope="module")
def usable_predictions(odd_dir):
    rows = (row for row in read_rows(odd_dir, "prediction_log") if None not in row)
    return [
        row
        for row in rows
        if 0 <= row[3] <= 5 and math.isfinite(row[4]) and math.isfinite(row[5])
    ]


@pytest.fixture(scope="module")
def logged_metrics(odd_dir, world, served, usable_predictions):
    """Return the expected metrics for logged models as ``{(model, metric): (value, normalized rank)}``."""
    values = {}
    for model in {
        row[2] for row in read_rows(odd_dir, "prediction_log")
    } | served.keys():
        model_predictions = [
            (*row[:2], *row[3:6]) for row in usable_predictions if row[2] == model
        ]
        model_metrics = prediction_metrics(model_predictions) | world.list_metrics(
            served.get(model, {})
        )
        values[model] = (
            model_metrics if model_predictions else dict.fromkeys(METRICS, 0)
        )

    def compute_rank(model, metric):
        scores = {
            name: round(row[metric], 9) * (-1 if metric in METRICS[:2] else 1)
            for name, row in values.items()
        }
        return mean(
            (other < scores[model]) + (other == scores[model]) / 2
            for other in scores.values()
        )

    return {
        (model, name): (values[model][name], compute_rank(model, name))
        for model in values
        for name in METRICS
    }


def assert_rows_match_by_key(rows, num_key_columns, expected):
    assert len(rows) == len(expected)
    assert {row[:num_key_columns]: row[num_key_columns:] for row in rows} == {
        key: pytest.approx(values) for key, values in expected.items()
    }


def compute_co_rated_pairs(world):
    """Return ``{(movie_a, movie_b): (co-rater count, MSD similarity)}`` for pairs with ``movie_a < movie_b``."""
    counts = Counter(
        pair
        for user_ratings in world.by_user.values()
        for pair in combinations(sorted(user_ratings), 2)
    )
    return {
        pair: (count, world.similarity(*pair, "msd")) for pair, count in counts.items()
    }


def test_ratings_profile(result, odd_dir):
    expected = {}
    for name in ("ratings", "holdout_ratings"):
        rows = read_rows(odd_dir, name)
        users, movies = ({row[column] for row in rows} - {None} for column in (0, 1))
        pairs = {row[:2] for row in rows if None not in row[:2]}
        latest = get_latest_ratings(rows)
        expected[name,] = (
            len(rows),
            len(users),
            len(movies),
            len(pairs),
            len(latest),
            mean(latest.values()),
        )
    assert_rows_match_by_key(result(ratings.ratings_profile), 1, expected)


def test_interaction_matrix_indexes_ids_lexicographically(result, world):
    known = {
        pair: rating
        for pair, rating in world.ratings.items()
        if pair[1] in world.titles
    }
    users = sorted({user for user, _ in known}, key=str)
    movies = sorted(world.titles, key=str)
    expected = {
        (user, movie): (users.index(user), movies.index(movie), known[user, movie])
        for user, movie in known
    }
    assert_rows_match_by_key(result(ratings.interaction_matrix), 2, expected)


def test_known_user_holdout_and_unseen_candidate_counts(result, world):
    expected_holdout = {
        pair: (rating,)
        for pair, rating in world.holdout.items()
        if pair[0] in world.by_user
    }
    assert_rows_match_by_key(
        [row[:3] for row in result(ratings.known_user_holdout)], 2, expected_holdout
    )
    expected_counts = {
        (user,): (len(seen), len(world.by_movie.keys() - seen))
        for user, seen in world.by_user.items()
    }
    assert_rows_match_by_key(
        result(ratings.unseen_candidate_counts), 1, expected_counts
    )


def test_item_similarity_filters_by_minimum_support(spark, supplied):
    expected = {
        pair: values
        for pair, values in compute_co_rated_pairs(
            ReferenceDataset.read(supplied("sf0.001"))
        ).items()
        if values[0] >= 20
    }
    assert expected
    assert_rows_match_by_key(
        models.item_similarity_supported(spark, supplied("sf0.001")).collect(),
        2,
        expected,
    )


def test_neighbor_model_update_matches_full_refit(result, inputs, odd_dir, world):
    merged = ReferenceDataset(
        get_latest_ratings(
            read_rows(odd_dir, "ratings") + inputs.delivery().ratings.collect()
        ),
        {},
        [],
    )
    original_pairs = compute_co_rated_pairs(world)
    expected = {
        pair: (*values, *original_pairs.get(pair, (0, None)))
        for pair, values in compute_co_rated_pairs(merged).items()
    }
    assert len(expected) > len(original_pairs)
    assert_rows_match_by_key(result(models.update_neighbor_model), 2, expected)


def test_cold_start_genre_coverage(result, world):
    rows = sorted(result(cold_start.cold_start_genre_spread))
    expected = world.coverage_list(None)
    genres = {
        token.strip() for movie, _ in expected for token in world.pieces[movie]
    } - {""}
    assert [(row.movie_id, row.score, row.genres_covered) for row in rows] == [
        (*e, len(genres)) for e in expected
    ]


def test_list_checks(result, world, served):
    expected = {}
    for model, lists in served.items():
        for user, movies in lists.items():
            num_seen = len(world.seen(user).keys() & movies)
            num_unknown = len(set(movies) - world.titles.keys())
            expected[model, user] = (
                len(movies),
                len(movies) - len(set(movies)),
                num_seen,
                num_unknown,
                num_seen == 0,
            )
    assert_rows_match_by_key(result(metrics.list_checks), 2, expected)


def test_list_metrics_with_tfidf(result, odd_dir, world, served):
    stop_words = "", "(no genres listed)"
    terms = {
        movie: Counter(
            term
            for term in map(str.strip, genres.lower().split("|"))
            if term not in stop_words
        )
        for movie, _, genres in read_rows(odd_dir, "movies")
    }
    doc_freq = Counter(term for tf in terms.values() for term in tf)
    vectors = {}
    for movie, tf in terms.items():
        tfidf = {
            ("tfidf", term): n * (math.log((1 + len(terms)) / (1 + doc_freq[term])) + 1)
            for term, n in tf.items()
        }
        vector = {
            key: value / math.hypot(*tfidf.values()) for key, value in tfidf.items()
        }
        vector |= dict.fromkeys(world.pieces[movie], 1)
        vectors[movie] = {
            key: value / math.hypot(*vector.values()) for key, value in vector.items()
        }
    tfidf_reference = copy.copy(world)
    tfidf_reference.cosine = lambda a, b: sum(
        value * vectors[b].get(key, 0) for key, value in vectors[a].items()
    )

    rows = result(metrics.list_metrics_tfidf)
    metric_names = list(rows[0].asDict())[1:]
    assert_rows_match_by_key(
        rows,
        1,
        {
            (model,): tuple(
                map(tfidf_reference.list_metrics(served[model]).get, metric_names)
            )
            for model in served
        },
    )


def test_normalized_metric_ranks_handle_ties(result, logged_metrics):
    assert_rows_match_by_key(result(metrics.metric_rank_normalized), 2, logged_metrics)


def test_model_aggregate_score(result, logged_metrics):
    scores = {
        model: mean(logged_metrics[model, name][1] for name in METRICS)
        for model, _ in logged_metrics
    }
    ranked_models = sorted(scores, key=lambda model: (-round(scores[model], 9), model))
    expected = {
        (model,): (score, ranked_models.index(model) + 1)
        for model, score in scores.items()
    }
    assert_rows_match_by_key(result(metrics.model_aggregate_score), 1, expected)


def test_fallback_strategy_comparison(result, odd_dir, world):
    users = {user for _, user in read_rows(odd_dir, "target_users")}
    rows = {
        row.strategy: row for row in result(evaluation.fallback_strategy_comparison)
    }
    for strategy, recommend in {
        "blended": world.blended_list,
        "popular_genre_coverage": world.coverage_list,
    }.items():
        expected = world.list_metrics(
            {user: get_movie_ids(recommend(user)) for user in users}
        ) | {"list_users": len(users)}
        assert {name: rows[strategy][name] for name in expected} == pytest.approx(
            expected
        )


def test_stream_movie_scores(result, world):
    prior = np.quantile([len(raters) for raters in world.by_movie.values()], 0.6)
    expected = {
        (movie,): (
            len(movie_ratings),
            mean(movie_ratings.values()),
            (sum(movie_ratings.values()) + prior * world.mean)
            / (len(movie_ratings) + prior),
        )
        for movie, movie_ratings in world.by_movie.items()
    }
    assert_rows_match_by_key(result(streams.stream_movie_scores), 1, expected)


def test_stream_user_history(result, odd_dir, world):
    valid_rows = [
        row
        for row in read_rows(odd_dir, "ratings")
        if None not in row and 0 <= row[2] <= 5
    ]
    expected = {}
    for user, user_ratings in world.by_user.items():
        tier = (
            "cold"
            if len(user_ratings) < 2
            else "personalized" if len(user_ratings) < 20 else "heavy"
        )
        expected[user,] = (
            len(user_ratings),
            mean(user_ratings.values()),
            max(row[3] for row in valid_rows if row[0] == user),
            tier,
        )
    assert_rows_match_by_key(result(streams.stream_user_history), 1, expected)


def test_stream_fallback_recommendations(result, odd_dir, world):
    assert sorted(result(streams.stream_fallback_answers)) == sorted(
        (
            request_id,
            user,
            get_movie_ids(
                world.blended_list(user, top_n or 10, parse_preferences(genres))
            ),
        )
        for request_id, user, top_n, genres, _ in set(
            read_rows(odd_dir, "list_requests")
        )
        if user is not None
        and len(world.seen(user)) < 2
        and (top_n is None or top_n > 0)
    )


def test_stream_daily_accuracy(result, usable_predictions):
    errors_by_model_day = defaultdict(list)
    for _, _, model, true_rating, predicted_rating, _, timestamp in usable_predictions:
        errors_by_model_day[model, timestamp.date()].append(
            abs(predicted_rating - true_rating)
        )
    expected = {
        key: (len(errors), math.sqrt(mean(np.square(errors))), mean(errors))
        for key, errors in errors_by_model_day.items()
    }
    assert_rows_match_by_key(result(streams.stream_daily_accuracy), 2, expected)


def test_single_fit_produces_metrics_and_recommendations(result, odd_dir, world):
    requests = {
        row[0]: (row[1], 10 if row[2] is None else row[2])
        for row in read_rows(odd_dir, "list_requests")
    }
    rows = result(evaluation.evaluate_and_recommend)
    assert sorted(row.request_id for row in rows) == sorted(
        key for key in requests if requests[key][0] is not None
    )
    expected = prediction_metrics(world.knn_predictions(world.holdout))
    for row in rows:
        recommend = (
            world.coverage_list if len(world.seen(row.user_id)) < 2 else world.knn_list
        )
        assert row.base_movie_ids == get_movie_ids(recommend(*requests[row.request_id]))
        assert row.movie_ids == row.base_movie_ids or row.source.endswith("injection")
        assert row.titles == [
            world.titles.get(movie, "(title unavailable)") for movie in row.movie_ids
        ]
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_export_from_raw_files_fills_every_template_row(prepare, inputs, odd_dir):
    export_df = prepare()(serving.raw_to_submission)
    batch = inputs.delivery()
    reference = ReferenceDataset(
        get_latest_ratings(batch.ratings.collect()),
        {},
        [movie[:3] for movie in batch.movies.collect()],
    )
    template = dict(read_rows(odd_dir, "target_users"))
    lists = collect_lists_by_key(export_df, "line_no")
    for line_no, user in template.items():
        unseen = reference.titles.keys() - reference.seen(user)
        assert (
            len(unseen.intersection(get_movie_ids(lists[line_no])))
            == len(lists[line_no])
            == min(10, len(unseen))
        )
    cold_start_lists = {
        line_no: reference.blended_list(user)
        for line_no, user in template.items()
        if len(reference.seen(user)) < 2
    }
    assert_same_lists(
        collect_lists_by_key(export_df.filter("is_fallback"), "line_no"),
        cold_start_lists,
    )
