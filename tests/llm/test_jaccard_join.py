"""Tests for the grouped prefix join, checked against a brute-force all-pairs comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import components, group_join
from matinee.llm.jaccard_join import (
    JaccardSettings,
    find_near_duplicates,
    find_similar_pairs,
)
from matinee.llm.shingles import compute_parity_bitmaps, compute_shingle_sets
from matinee.session import BROADCAST_BYTES_KEY
from tests.helpers import configured, create_df
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width=5, percent=80):
    shingle_sets = [shingles(text, width) for _, text in rows]
    shingle_ids = {
        shingle: index for index, shingle in enumerate(set().union(*shingle_sets))
    }
    bitsets = [
        sum(1 << shingle_ids[shingle] for shingle in shingle_set)
        for shingle_set in shingle_sets
    ]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = (bitsets[a] & bitsets[b]).bit_count()
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    component_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return to_multiset(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            map(len, clusters),
        )
    )


def apply_random_edits(text, seed, num_edits):
    rng = random.Random(seed)
    words = split_words(text)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the node pairs sent to verification in each pass."""
    pairs_by_pass = []
    original_verify = group_join.GroupJoin._verified

    def record_and_verify(join, pairs_df, *args):
        pairs_by_pass.append(
            [
                frozenset(pair)
                for pair in pairs_df.select("node", "pivot_node").collect()
            ]
        )
        return original_verify(join, pairs_df, *args)

    monkeypatch.setattr(group_join.GroupJoin, "_verified", record_and_verify)
    return pairs_by_pass


def test_duplicates_chains_and_borderline_pairs_match_brute_force(spark):
    chain_words = split_words(generate_text("chain", 400))
    boundary_words = split_words(generate_text("edge", 104))
    texts = [
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(" ".join(boundary_words[:size]) for size in (104, 84)),
        *(
            " ".join(split_words(generate_text("apart", 104))[:size])
            for size in (104, 83)
        ),
        *("Short one", "SHORT\tONE", "short one too", "É", "é"),
        *(
            apply_random_edits(generate_text("base", 200), seed, seed % 7)
            for seed in range(30)
        ),
        apply_random_edits(generate_text("long", 30_000), 0, 100),
    ]
    rows = (
        make_edge_case_rows()
        + list(enumerate(texts, start=100))
        + [(None, "short one")]
    )
    result = find_near_duplicates(
        create_documents_df(spark, rows), JaccardSettings(hot_from=10)
    ).collect()
    assert to_multiset(row[:4] for row in result) == brute_force_clusters(rows)
    assert all(row.doc_id == row.component_id for row in result if row.kept)
    assert sum(row.component_size for row in result if row.kept) == len(rows)


def test_tokens_requiring_multiple_pivots_miss_no_matches(
    spark, monkeypatch, verified_pairs
):
    monkeypatch.setattr(group_join, "_PIVOT_GROWTH", 8)
    rng = random.Random(7)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmn", rng.randrange(5, 10))))
        for doc_id in range(150)
    ]
    result = find_near_duplicates(
        create_documents_df(spark, rows), JaccardSettings(width=1, percent=75)
    ).collect()
    assert to_multiset(row[:4] for row in result) == brute_force_clusters(
        rows, width=1, percent=75
    )
    assert len(verified_pairs) >= 3


def test_candidates_above_broadcast_limit_fetch_texts_with_shuffle_join(spark):
    rows = make_edge_case_rows() + [
        (100 + seed, apply_random_edits(generate_text("base", 200), seed, seed % 7))
        for seed in range(20)
    ]
    with configured(
        spark, {BROADCAST_BYTES_KEY: 1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result = find_near_duplicates(create_documents_df(spark, rows)).collect()
    assert to_multiset(row[:4] for row in result) == brute_force_clusters(rows)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(11)
    token_sets = {
        doc_id: frozenset(rng.sample("abcdefghij", rng.randrange(9)))
        for doc_id in range(200)
    }
    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in token_sets.items()]
    min_id_by_set = {
        tokens: doc_id for doc_id, tokens in reversed(token_sets.items()) if tokens
    }
    pairs_df, members_df = find_similar_pairs(
        create_documents_df(spark, rows), JaccardSettings(width=1)
    )
    assert to_multiset(members_df) == to_multiset(
        (doc_id, min_id_by_set[tokens])
        for doc_id, tokens in token_sets.items()
        if tokens
    )
    expected_pairs = (
        (a, b)
        for a, b in combinations(min_id_by_set, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    )
    assert to_multiset(pairs_df) == to_multiset(
        sorted((min_id_by_set[a], min_id_by_set[b])) for a, b in expected_pairs
    )


def test_large_cluster_verifies_linear_number_of_pairs(spark, verified_pairs):
    base_text = generate_text("base", 300)
    rows = list(
        enumerate(
            [base_text] * 500
            + [
                apply_random_edits(base_text, seed, 1 + seed % 3)
                for seed in range(1000)
            ]
        )
    )
    result_df = find_near_duplicates(create_documents_df(spark, rows))
    assert to_multiset(result_df.select("component_id", "kept")) == {
        (0, True): 1,
        (0, False): 1499,
    }
    assert sum(map(len, verified_pairs)) < 2000


def test_templated_texts_verify_few_pairs_without_duplicates(spark, verified_pairs):
    rng = random.Random(3)
    template = list(enumerate(split_words(generate_text("template", 200))))
    filled_templates = [
        [f"slot{rng.randrange(8)}" if i % 20 == 10 else word for i, word in template]
        for _ in range(2000)
    ]
    rows = list(enumerate(map(" ".join, filled_templates)))
    result = find_near_duplicates(create_documents_df(spark, rows)).collect()
    assert to_multiset(row[:4] for row in result) == brute_force_clusters(rows)
    pairs = [pair for pass_pairs in verified_pairs for pair in pass_pairs]
    assert len(set(pairs)) == len(pairs) < math.comb(len(rows), 2) / 50


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sets(st.integers(0, 3000), max_size=400), min_size=2, max_size=4))
def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference(token_sets):
    bitmaps = compute_parity_bitmaps(
        compute_shingle_sets(
            [" ".join(map(str, tokens)).encode() for tokens in token_sets], 1
        )
    ).view(np.uint64)
    for (left_set, left_bitmap), (right_set, right_bitmap) in combinations(
        zip(token_sets, bitmaps), 2
    ):
        num_cancelled = len(left_set ^ right_set) - int(
            np.bitwise_count(left_bitmap ^ right_bitmap).sum()
        )
        assert num_cancelled >= 0 and num_cancelled % 2 == 0


def test_connected_components_merges_long_paths_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    nodes = random.Random(1).sample(range(-100, 100), 40)
    paths = nodes[:30], nodes[30:]
    edges = [(a, b) for path in paths for a, b in zip(path, path[1:])] + [(500, 500)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        result = components.connected_components(
            create_df(spark, "a long, b long", edges), tasks=4
        ).collect()
    assert sorted(result) == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )


@pytest.mark.parametrize("setting", [{"width": 0}, {"percent": 0}, {"percent": 101}])
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match="must"):
        JaccardSettings(**setting)
