"""Tests for merging the genre posting lists used by preference-based cold-start recommendations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.models.cold_start import BLENDED_STRATEGY, ColdStartRanker
from matinee.models.genre_postings import GenrePostings, merge_postings
from matinee.session import BROADCAST_BYTES_KEY
from tests.helpers import assert_same_lists, configured, create_df, collect_lists_by_key


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 99), min_size=1), max_size=5), st.integers(1, 4))
def test_merge_returns_first_positions_per_overlap_count(postings, limit):
    positions, overlaps, _ = merge_postings(
        [np.array(sorted(posting_list)) for posting_list in postings], 100, limit
    )
    for overlap in range(len(postings) + 1):
        expected = [
            pos
            for pos in range(100)
            if sum(pos in posting_list for posting_list in postings) == overlap
        ]
        assert positions[overlaps == overlap].tolist() == expected[:limit]


def test_merge_stops_early_when_overlap_buckets_are_full():
    def count_scanned(size):
        return merge_postings(
            [np.arange(0, size, step) for step in (2, 3, 5)], size, 10
        )[2]

    assert count_scanned(1_000_000) == count_scanned(10_000) < 500


@pytest.mark.parametrize("genres", [9, 15])
def test_rows_per_preference_set_do_not_grow_with_genre_set_count(spark, genres):
    keys_expr = f"filter(sequence(0L, {genres - 1}), genre -> getbit(id, int(genre)) = 1) AS genre_keys"
    postings = GenrePostings(
        spark.range(2**genres).selectExpr("id + 1 AS shelf", keys_expr),
        genres * 2**genres,
    )
    preferences_df = create_df(
        spark,
        "taste long, genres array<long>, length int",
        [(1, [], 5), (2, [0, 3, 8], 5), (3, [99], 5)],
    )
    assert dict(
        postings.leading_shelves(preferences_df).groupBy("taste").count().collect()
    ) == {1: 5, 2: 20, 3: 5}


def test_recommendations_are_unchanged_when_postings_exceed_broadcast_limit(
    spark, inputs, train, catalog
):
    def collect_recs():
        return collect_lists_by_key(
            ColdStartRanker(train, catalog).recommend(
                inputs.requests(), BLENDED_STRATEGY
            ),
            "request_id",
        )

    broadcast_recs = collect_recs()
    with configured(spark, {BROADCAST_BYTES_KEY: 1000}):
        assert_same_lists(collect_recs(), broadcast_recs)
