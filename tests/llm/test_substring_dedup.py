"""Tests for substring deduplication, checked against brute-force n-gram counting."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.lempel_ziv import ReferenceDictionary, split_anchored_blocks
from matinee.llm.substring_dedup import (
    find_duplicate_spans,
    remove_duplicate_spans,
    strip_duplicate_spans,
)
from matinee.llm.words import Words
from tests.helpers import assert_same_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sql,
    split_words,
)


def find_duplicate_positions(texts, window):
    """Return, for each text, the word positions covered by n-grams that occur more than once across all texts."""
    ngrams_by_text = [
        list(zip(*(split_words(text)[shift:] for shift in range(window))))
        for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        for ngrams in ngrams_by_text
    ]


def assert_matches_brute_force(result_df, rows, window):
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(duplicate_positions),
            *(
                word
                for i, word in enumerate(split_words(text))
                if i not in duplicate_positions
            ),
        )
        for (doc_id, text), duplicate_positions in zip(
            rows, find_duplicate_positions([text for _, text in rows], window)
        )
    ]
    assert to_multiset(
        (*row[:3], *split_words(row.text)) for row in result_df.collect()
    ) == to_multiset(expected)


def test_removes_only_duplicate_passages(spark):
    passage = generate_text("passage", 60)
    boilerplate = generate_text("boilerplate", 45)
    texts = [
        f"{generate_text(10, 40)} {passage}",
        f"{passage.replace(' ', chr(9))}\n{generate_text(11, 40)}",
        " ".join(split_words(passage)[:34]),
        " ".join(split_words(passage)[5:40]),
        passage.upper(),
        f"{generate_text('twice', 35)} between {generate_text('twice', 35)}",
        "spam " * 35,
        "eggs " * 36,
        "ham " * 900,
        *(
            f"{generate_text(seed, seed % 20)} {boilerplate} {generate_text(-seed, 9)}"
            for seed in range(100, 160)
        ),
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, start=100))
    assert_matches_brute_force(
        remove_duplicate_spans(create_documents_df(spark, rows), blocks_per_task=4),
        rows,
        35,
    )


@pytest.mark.parametrize(("window", "blocks_per_task"), [(7, 3), (9, 10_000)])
def test_random_small_vocabulary_texts_match_brute_force(
    spark, window, blocks_per_task
):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(
        remove_duplicate_spans(
            create_documents_df(spark, rows), window, blocks_per_task
        ),
        rows,
        window,
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from("ab"), max_size=30).map(" ".join),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 9),
)
def test_per_anchor_factors_cover_exactly_the_duplicate_ngrams(texts, window):
    text_indices, blocks = split_anchored_blocks(
        Words([text.encode() for text in texts]), window
    )
    covered_positions = [set() for _ in texts]
    for anchor in set(blocks["anchor"]):
        block_indices = np.flatnonzero(blocks["anchor"] == anchor)
        if blocks["occurrences"][block_indices].sum() > 1:
            block_words = [
                split_words(texts[text_indices[i]])[blocks["start"][i] :][
                    : blocks["length"][i]
                ]
                for i in block_indices
            ]
            for block, offset, length, *_ in ReferenceDictionary(
                [" ".join(words).encode() for words in block_words], window
            ).factors():
                start = blocks["start"][block_indices[block]] + offset
                covered_positions[text_indices[block_indices[block]]] |= set(
                    range(start, start + length)
                )
    assert covered_positions == find_duplicate_positions(texts, window)


def test_each_duplicate_span_references_another_occurrence(spark):
    texts = dict(
        enumerate(
            f"{generate_text(seed, seed)} {generate_text('shared', 50)} {generate_text(-seed, 5)}"
            for seed in range(4)
        )
    )
    spans = find_duplicate_spans(
        create_documents_df(spark, list(texts.items()))
    ).collect()
    assert {span.key_id for span in spans} == set(texts)
    for doc_id, _, start, length, source_id, source_start in spans:
        assert length >= 35 and (doc_id, start) != (source_id, source_start)
        assert (
            split_words(texts[doc_id])[start:][:length]
            == split_words(texts[source_id])[source_start:][:length]
        )


def test_stripping_preserves_columns_and_whitespace_in_remaining_text(spark):
    passage = generate_text("passage", 40)
    rows = [
        (1, f"Title\n\n{passage}\nThe  end\n"),
        (2, passage),
        (3, f"Intro: {passage}\n"),
    ]
    rows += [(4, None), (5, " as\tis ")]
    stripped_df = strip_duplicate_spans(
        create_documents_df(spark, rows).withColumn("n_chars", F.lit(-1))
    )
    expected = [
        (1, "Title\n\nThe  end\n", 16),
        (3, "Intro:", 6),
        (4, None, -1),
        (5, " as\tis ", -1),
    ]
    assert to_multiset(stripped_df) == to_multiset(
        (doc_id, text, *CONFLICTING_COLUMNS, n_chars)
        for doc_id, text, n_chars in expected
    )


def test_non_numeric_n_chars_column_is_unchanged(spark):
    rows = [
        (doc_id, f"{generate_text('passage', 40)} end{doc_id}") for doc_id in (1, 2)
    ]
    stripped_df = strip_duplicate_spans(
        create_documents_df(spark, rows).withColumn("n_chars", F.struct(F.lit(7)))
    )
    assert to_multiset(stripped_df) == to_multiset(
        (doc_id, f"end{doc_id}", *CONFLICTING_COLUMNS, (7,)) for doc_id in (1, 2)
    )


def test_word_hashes_are_consistent_and_collision_free():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "abcdefgh abcdefgh\x00 abcdefghabcdefgh abcdefgh \x00 \x00\x00"
    ]
    words = Words([text.encode() for text in texts])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words.hashes, expected)))
        == len(set(words.hashes))
        == len(set(expected))
    )


def test_report_matches_reference_sql(spark, supplied):
    folder = supplied("sf0.001")
    expected = run_sql(queries.REPEATED_PASSAGES_SQL, folder)
    assert_same_table(queries.repeated_passages(spark, folder).toArrow(), expected)
