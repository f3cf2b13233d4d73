"""Tests for grouping spelling variants under their canonical form."""

import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest

from matinee.llm.spelling_variants import (
    find_spelling_variants,
    extract_word_occurrences,
)
from matinee.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests.helpers import configured, create_df
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def extract_tokens(text):
    tokens = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), token) for token in tokens]


def is_one_edit_apart(a, b):
    prefix_len = len(commonprefix([a, b]))
    return a != b and (
        a[prefix_len + 1 :] == b[prefix_len + 1 :]
        or a[prefix_len:] == b[prefix_len + 1 :]
        or a[prefix_len + 1 :] == b[prefix_len:]
    )


def brute_force_variants(counts, min_length=6, min_count=5, dominance=5):
    counts = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    words_by_length = defaultdict(list)
    preferred_forms = {}
    neighbours = {}
    for word in counts:
        words_by_length[len(word)].append(word)
    for word in counts:
        neighbours[word] = [
            candidate
            for delta in (-1, 0, 1)
            for candidate in words_by_length[len(word) + delta]
            if is_one_edit_apart(word, candidate)
        ]
        most_frequent = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        preferred_forms[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= dominance * counts[word]
            else None
        )

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return [
        (
            word,
            preferred_forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms[word]),
        )
        for word, n in counts.items()
    ]


def create_occurrences_df(spark, counts):
    """Create one row per word occurrence, with extra columns whose names collide with those the operator uses."""
    counts_df = create_df(spark, "word string, n int", counts.items())
    return counts_df.selectExpr(
        "word", "n", "explode(sequence(1, n)) AS id", "'x' AS form"
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows(long_words=3000) + [
        (50, generate_text(9, 6000, vocabulary=400)),
        (51, "ÉCOLES Écoles écoles×÷ " * 5),
    ]
    counts = Counter(token for _, text in rows for token in extract_tokens(text))
    assert to_multiset(
        find_spelling_variants(
            extract_word_occurrences(create_documents_df(spark, rows))
        )
    ) == to_multiset(brute_force_variants(counts))


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_BYTES_KEY: 500, GROUP_ROWS_KEY: 20}],
    ids=["broadcast", "salted"],
)
def test_dense_neighbourhoods_with_repeated_letters_and_ties_match_brute_force(
    spark, limits
):
    rng = random.Random(0)
    words = {"".join(rng.choices("a$￿😀", k=rng.randint(1, 5))) for _ in range(900)}
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16]) for word in sorted(words)} | {
        None: 3,
        "": 3,
    }
    with configured(spark, limits):
        variants_df = find_spelling_variants(
            create_occurrences_df(spark, counts), min_length=1, min_count=1, dominance=2
        )
    assert to_multiset(variants_df) == to_multiset(
        brute_force_variants(counts, 1, 1, 2)
    )


@pytest.mark.parametrize("links", [1, 3, 5])
def test_variant_chain_resolves_to_root(spark, links):
    counts = {"stream" + "s" * step: 5 * 5**step for step in range(links + 1)}
    variants_df = find_spelling_variants(create_occurrences_df(spark, counts))
    assert to_multiset(variants_df) == to_multiset(brute_force_variants(counts))
    assert {row.root for row in variants_df.collect()} == {max(counts)}


def test_finds_neighbours_above_and_below_hashing_length_threshold(spark):
    counts = {}
    for length in (63, 64, 65, 66, 67, 20_000):
        word = ("abbé" * length)[:length]
        counts |= {
            word: 25,
            word[1:]: 5,
            word[:9] + word[10:]: 5,
            word[:30] + "x" + word[31:]: 5,
            word + "z": 5,
        }
    assert to_multiset(
        find_spelling_variants(create_occurrences_df(spark, counts))
    ) == to_multiset(brute_force_variants(counts))


def test_empty_input_returns_no_rows(spark):
    variants_df = find_spelling_variants(
        extract_word_occurrences(create_documents_df(spark, []))
    )
    assert variants_df.collect() == []
    assert variants_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
