"""Tests comparing rule metrics with a pure-Python reference, and policies and ablations with hand-computed results."""

import re
from collections import Counter

import pytest

from matinee.llm import queries
from matinee.llm.quality_rules import (
    BASE_POLICY,
    FilterPolicy,
    compute_rule_ablations,
    apply_policy,
    rule_bit,
    evaluate_rules,
)
from matinee.llm.tables import read_table
from tests.helpers import create_df
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = list(zip(*(words[shift:] for shift in range(5))))
    counts = Counter(ngrams)
    repeated_positions = {
        start + shift
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for shift in range(5)
    }
    char_counts = (
        len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]")
    )
    return (
        len(words),
        sum(map(len, words)),
        *char_counts,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "ab c d e f a bc d e f",
        "x\n \n \nx\nx \nx",
        "spam " * 50_000,
    ]
    rows = make_edge_case_rows() + list(
        enumerate(
            texts + [generate_text(seed, seed, vocabulary=3) for seed in range(80)],
            start=100,
        )
    )
    metrics_df = (
        evaluate_rules(create_documents_df(spark, rows))
        .filter("failures >= 0")
        .drop("failures")
    )
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *compute_reference_metrics(text or "")) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(spark):
    clean_words = split_words(generate_text("clean", 50))
    words_by_rule = {
        None: clean_words,
        "too_few_words": clean_words[:9],
        "repeated_passages": clean_words + clean_words[:6],
        "many_symbols": [f"{word}##" for word in clean_words],
        "repeated_lines": [f"{word}\nok\nok\n" for word in clean_words],
        "very_short_words": "abcdefghijkl",
        "very_long_words": [word * 9 for word in clean_words],
        "mostly_capitals": [word.upper() for word in clean_words],
    }
    rule_results_df = evaluate_rules(
        create_documents_df(
            spark, list(enumerate(map(" ".join, words_by_rule.values())))
        )
    )
    assert sorted(
        apply_policy(rule_results_df).select("doc_id", "failures", "kept").collect()
    ) == [
        (doc_id, rule_bit(rule) if rule else 0, rule is None)
        for doc_id, rule in enumerate(words_by_rule)
    ]


def test_policies_and_ablations_use_failure_bitmask_without_text(spark):
    rows = [(0, 50), (1, 3), (1, 4), (3, 6), (2, 90), (4, 70), (5, 8)]
    rule_results_df = create_df(spark, "failures bigint, n_words bigint", rows)
    assert [
        row.kept for row in apply_policy(rule_results_df, BASE_POLICY).collect()
    ].count(True) == 2
    assert sorted(
        compute_rule_ablations(
            rule_results_df, [BASE_POLICY, FilterPolicy("v9", ("many_symbols",))]
        ).collect()
    ) == [
        ("v1", "repeated_passages", 2, 2, 1, 90),
        ("v1", "too_few_words", 4, 2, 3, 15),
        ("v9", "many_symbols", 2, 5, 2, 78),
    ]


def test_empty_input_returns_no_rows(spark):
    rule_results_df = evaluate_rules(create_documents_df(spark, []))
    assert (
        rule_results_df.collect()
        == compute_rule_ablations(rule_results_df).collect()
        == []
    )


def test_rejects_unknown_rule():
    with pytest.raises(ValueError, match="unknown rule"):
        FilterPolicy("v0", ("too_dull",))


def test_report_avoids_python_udfs_and_shuffles_and_agrees_with_labels(
    spark, supplied, capsys
):
    report_df = queries.rule_verdicts(spark, supplied("sf0.01"))
    report_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    rows = report_df.join(
        read_table(spark, supplied("sf0.01"), "labels"), "doc_id"
    ).collect()
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert all(row.kept != row.base_failed for row in rows if row.quality == 1)
    assert sum(row.kept for row in rows if row.quality == 0) <= 0.15 * sum(
        row.quality == 0 for row in rows
    )
