"""Tests for importance resampling of documents towards a target corpus."""

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import queries
from matinee.llm.importance_resampling import (
    HashedNgramFeatures,
    iter_count_bit_planes,
    resample,
    to_signed_bit_planes,
    bit_sliced_dot,
)
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
)


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_scores(rows, target_texts, percent=10, features=HashedNgramFeatures()):
    def hash_ngrams(text):
        words = tokenize_words(text)
        sizes = range(1, features.longest + 1)
        ngrams = [
            " ".join(words[start : start + size])
            for size in sizes
            for start in range(len(words) - size + 1)
        ]
        return [crc32(ngram.encode()) % features.buckets for ngram in ngrams]

    source_counts, target_counts = (
        Counter(bucket for text in texts for bucket in hash_ngrams(text))
        for texts in ([row[1] for row in rows], target_texts)
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for doc_id, text in rows:
        doc_buckets = hash_ngrams(text)
        weight = sum(map(log_ratios.get, doc_buckets)) // max(len(doc_buckets), 1)
        uniform = (
            int(sha256(f"2024:{'' if doc_id is None else doc_id}")[:8], 16) + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            [doc_id, len(tokenize_words(text)), len(doc_buckets), weight, score, None]
        )
    eligible = [row for row in scored if row[1] >= 20]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0], row[2]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[5] = rank
    return scored


@settings(deadline=None)
@given(
    st.lists(st.integers(-40_000, 40_000), min_size=1, max_size=200),
    st.integers(0, 2**32),
)
def test_bit_sliced_dot_matches_direct_sum(weights, seed):
    rng, weights = np.random.default_rng(seed), np.array(weights)
    doc_buckets = [rng.zipf(1.5, size) % len(weights) for size in (0, 1, 3000, 0, 40)]
    count_planes = iter_count_bit_planes(
        np.array([len(buckets) for buckets in doc_buckets]),
        np.concatenate(doc_buckets),
        len(weights),
    )
    assert bit_sliced_dot(
        count_planes, *to_signed_bit_planes(weights), len(doc_buckets)
    ).tolist() == [weights[buckets].sum() for buckets in doc_buckets]


@pytest.mark.parametrize(
    ("percent", "features"),
    [
        (10, HashedNgramFeatures()),
        (100, HashedNgramFeatures(97, 3)),
        (0, HashedNgramFeatures(1)),
    ],
)
def test_edge_case_rows_match_brute_force(spark, percent, features):
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(i, 15 + i % 30).title()) for i in range(200)
    ]
    target_texts = [generate_text("target", 500, vocabulary=300), None, "", "İ Straße"]
    result_df = resample(
        create_documents_df(spark, rows),
        create_documents_df(spark, list(enumerate(target_texts))),
        percent,
        features=features,
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_scores(rows, target_texts, percent, features)
    )


def test_cutoff_ties_prefer_smaller_id_and_duplicates_are_ranked_individually(spark):
    rows = [(doc_id, generate_text(1, 20)) for doc_id in range(3000)] + [
        (7, generate_text(1, 20))
    ] * 3000
    for percent in (10, 50):
        result_df = resample(
            create_documents_df(spark, rows), create_documents_df(spark, []), percent
        )
        assert to_multiset(result_df) == to_multiset(
            brute_force_scores(rows, [], percent)
        )


def test_documents_similar_to_target_are_sampled_more_often(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80, vocabulary=100 if doc_id % 2 else 5000))
        for doc_id in range(400)
    ]
    target_df = create_documents_df(
        spark, [(0, generate_text("target", 50_000, vocabulary=100))]
    )
    sampled_rows = (
        resample(create_documents_df(spark, rows), target_df)
        .filter("rank IS NOT NULL")
        .collect()
    )
    assert len(sampled_rows) == 40
    assert sum(row.doc_id % 2 for row in sampled_rows) >= 32


def test_empty_input_returns_no_rows(spark):
    assert (
        resample(
            create_documents_df(spark, []), create_documents_df(spark, [(1, "a b")])
        ).collect()
        == []
    )


def test_report_matches_brute_force_on_supplied_documents(spark, supplied):
    source_table, target_table = (
        pq.read_table(f"{supplied('sf0.01')}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    rows = list(
        zip(source_table["doc_id"].to_pylist(), source_table["text"].to_pylist())
    )
    expected = [
        (doc_id, *rest)
        for doc_id, _, *rest in brute_force_scores(
            rows, target_table["text"].to_pylist()
        )
    ]
    report_df = queries.benchmark_like_sample(spark, supplied("sf0.01"))
    assert to_multiset(report_df) == to_multiset(expected)
    assert {dtype for _, dtype in report_df.dtypes} == {"bigint"}
