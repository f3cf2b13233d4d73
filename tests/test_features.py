"""Tests for wide feature tables and genre-based nearest neighbours."""

import random

import pyarrow as pa
import pytest

from matinee.operators import genre_neighbors
from matinee.operators.features import item_features, scaled_year
from matinee.operators.profile_search import ProfileIndex
from matinee.queries.cleaning import movies_wide_table
from matinee.session import BROADCAST_BYTES_KEY
from tests.helpers import assert_same_lists, configured, create_df, collect_lists_by_key


def test_wide_table_matches_long_format_features(spark, inputs, odd_dir):
    wide_df = movies_wide_table(spark, odd_dir)
    assert {
        "genre_Saga",
        "genre_SAGA|2",
        "genre_saga|3",
        "genre_tfidf_docu.essay",
    } <= set(wide_df.columns)

    def collect_weights(features_df):
        return {
            (row.movie_id, row.kind, row.feature.split("|")[0]): row.weight
            for row in features_df.collect()
        }

    assert collect_weights(item_features(wide_df)) == pytest.approx(
        collect_weights(item_features(inputs.delivered_movies(), tfidf=True))
    )


def test_non_numeric_feature_values_are_treated_as_zero(spark):
    rows = [(1, "1", "2000.0"), (2, "?", None)]
    movies_df = create_df(
        spark, "movie_id bigint, genre_Saga string, release_year string", rows
    )
    assert sorted(item_features(movies_df).collect()) == [
        (1, "onehot", "genre_Saga", 1),
        (1, "year", "release_year", 1),
    ]


def test_constant_year_feature_is_dropped(spark):
    assert (
        scaled_year(
            create_df(spark, "movies", [(1, "A (2000)", ""), (2, "B (2000)", "")])
        ).collect()
        == []
    )


def test_search_prunes_candidates_for_profiles_with_many_genres():
    """All profiles share two genres, and each samples ten more from one of 100 genre clusters."""
    rng = random.Random(0)
    clusters = [rng.sample(range(2, 300), 14) for _ in range(100)]
    genre_sets = list(
        {frozenset([0, 1, *rng.sample(rng.choice(clusters), 10)]) for _ in range(4000)}
    )
    profiles = ["|".join(map(str, genres)) for genres in genre_sets]
    index = ProfileIndex.of(
        pa.table(
            {"profile": profiles, "ids": [[movie] for movie in range(len(genre_sets))]}
        )
    )
    results = [index.search(profile, 1, [], 11) for profile in profiles[:200]]
    for query_genres, (ids, _, _) in zip(genre_sets, results):
        assert (
            ids.tolist()
            == sorted(
                range(len(genre_sets)), key=lambda i: -len(query_genres & genre_sets[i])
            )[:11]
        )
    assert (
        sum(comparison_count for *_, comparison_count in results)
        < 200 * len(genre_sets) / 10
    )


@pytest.mark.parametrize(
    ("indexed_genres", "limits"),
    [(0, {}), (2, {}), (2, {BROADCAST_BYTES_KEY: 3000}), (10, {})],
)
def test_neighbors_are_exact_for_every_search_strategy(
    spark, catalog, world, monkeypatch, indexed_genres, limits
):
    monkeypatch.setattr(genre_neighbors, "MAX_INDEXED_GENRES", indexed_genres)
    with configured(spark, limits):
        neighbors_df = genre_neighbors.nearest_by_genre(catalog.movies, limit=4)
    neighbors_df = neighbors_df.toDF("of_movie", "list_rank", "movie_id", "score")

    def find_nearest(movie):
        candidates = [
            other
            for other in world.pieces
            if other != movie and world.cosine(movie, other) > 0
        ]
        return world.best(
            None, candidates, lambda other: world.cosine(movie, other), 4, decimals=9
        )

    assert_same_lists(
        collect_lists_by_key(neighbors_df, "of_movie"),
        {movie: find_nearest(movie) for movie in world.pieces if find_nearest(movie)},
    )
