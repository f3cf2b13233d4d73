"""Tests on a small raw batch with hand-computed expected results. The malformed values are synthetic."""

import math

import pytest

from matinee.queries import cleaning, cold_start, features, streams
from tests import odd_tables

RAW_MOVIES = [
    (10, "1", "Alpha (1990)", "Saga|Farce"),
    (20, "2.9", "Beta", "Saga"),
    (30, "+2", "Beta Again", "Quest"),
    (40, "x3", "Gamma", None),
    (50, "4", "NA", "Saga"),
    (60, " 5 ", "Épsilon (2001) ", "n/a"),
]
RAW_RATINGS = [
    (1, "7", "1", "2", "100"),
    (2, "7", "1.0", "5", "200"),
    (3, "7", "1", "5", "200"),
    (4, "8", "1", "3", "50"),
    (5, "8", "2", "1", "60"),
    (6, "8", "4", "4", "70"),
    (7, "9", "2", "5.5", "80"),
    (8, "9", "2", "4,5", "90"),
    (9, None, "2", "four", "90"),
]


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    odd_tables.write({"movies_raw": RAW_MOVIES, "ratings_raw": RAW_RATINGS}, data_dir)
    return lambda query: sorted(query(spark, str(data_dir)).collect())


def test_field_quality(rows_of):
    assert rows_of(cleaning.read_raw_files) == [
        ("movies_raw", "genres", 2, 0, 4, 23),
        ("movies_raw", "movie_id", 0, 1, 5, 12),
        ("movies_raw", "title", 1, 0, 5, 46),
        ("ratings_raw", "movie_id", 0, 0, 9, 11),
        ("ratings_raw", "rated_at", 0, 0, 9, 21),
        ("ratings_raw", "rating", 0, 2, 7, 16),
        ("ratings_raw", "user_id", 1, 0, 8, 8),
    ]


def test_rejected_movies(rows_of):
    expected = [
        (30, "+2", "duplicate"),
        (40, "x3", "invalid_movie_id"),
        (50, "4", "missing"),
    ]
    assert rows_of(cleaning.rejected_movies) == expected


def test_rejected_ratings(rows_of):
    reasons = {
        1: "duplicate",
        3: "duplicate",
        6: "orphan",
        7: "invalid_scale",
        8: "invalid_numeric",
        9: "missing",
    }
    assert rows_of(cleaning.rejected_ratings) == [
        (*RAW_RATINGS[line_no - 1], reason) for line_no, reason in reasons.items()
    ]


def test_stream_keeps_only_valid_ratings(rows_of):
    assert rows_of(streams.stream_clean_ratings) == [
        (7, 1, 5, 200),
        (8, 1, 3, 50),
        (8, 2, 1, 60),
    ]


def test_rare_genre_has_higher_tfidf_than_common_genre(rows_of):
    farce_idf = math.log(4 / 2) + 1
    saga_idf = math.log(4 / 3) + 1
    expected = [
        farce_idf / math.hypot(farce_idf, saga_idf),
        saga_idf / math.hypot(farce_idf, saga_idf),
        1,
    ]
    assert [row[-1] for row in rows_of(features.genre_tfidf)] == pytest.approx(expected)


def test_cold_start_recommendations(rows_of):
    """The global mean is 3 and the prior weight is 1.6 ratings. Only Alpha has a genre rated above the mean."""
    alpha_avg = (8 + 1.6 * 3) / 3.6
    beta_avg = (1 + 1.6 * 3) / 2.6
    assert rows_of(cold_start.raw_to_cold_start_list) == [
        ("blended", 1, 1, pytest.approx(1), "Alpha", 1990),
        (
            "blended",
            2,
            5,
            pytest.approx(0.8 * (3 - beta_avg) / (alpha_avg - beta_avg)),
            "Épsilon",
            2001,
        ),
        ("blended", 3, 2, pytest.approx(0), "Beta", None),
        ("popular_genre_coverage", 1, 1, 2, "Alpha", 1990),
        ("popular_genre_coverage", 2, 5, 0, "Épsilon", 2001),
        ("popular_genre_coverage", 3, 2, 1, "Beta", None),
    ]
