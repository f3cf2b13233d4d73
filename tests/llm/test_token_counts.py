"""Tests that compare prefix token counts with the SentencePiece tokenizer."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.tasks import BoundedCache, get_tokenizer_path
from matinee.llm.token_counts import (
    PrefixTokenCounter,
    longest_prefix_within,
    count_prefix_tokens,
    tokens_in_prefix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
)

MODEL_PATH = get_tokenizer_path(queries.TOKEN_COUNT_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)
PREFIX_COUNTER = PrefixTokenCounter(Path(MODEL_PATH).read_bytes())


def count(text):
    return len(REFERENCE_TOKENIZER.encode(text or ""))


def assert_exact_prefixes(text):
    _, deltas, _ = PREFIX_COUNTER.steps([b"before ", text.encode(), b""])
    assert deltas.cumsum().tolist() == [
        count(text[: end + 1]) for end in range(len(text))
    ]


@pytest.mark.parametrize(
    "text", EDGE_CASE_TEXTS[1:], ids=range(1, len(EDGE_CASE_TEXTS))
)
def test_prefix_counts_match_tokenizer_on_edge_cases(text):
    assert_exact_prefixes(text)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text(" ▁\n\raeinrst.=é😀", max_size=40) | st.text(max_size=20))
def test_prefix_counts_match_tokenizer_on_arbitrary_text(text):
    assert_exact_prefixes(text)


def test_counts_total_bytes_and_tokens_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    counts_df = count_prefix_tokens(create_documents_df(spark, rows), MODEL_PATH).drop(
        "steps"
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, len((text or "").encode()), count(text)) for doc_id, text in rows
    )


def test_stored_counts_support_truncation_queries(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    counts_df = count_prefix_tokens(
        create_documents_df(spark, list(enumerate(texts))), MODEL_PATH
    )
    counts_df = counts_df.withColumn("n", F.explode(F.lit([-1, 0, 3, 7, 10_000, None])))
    steps_col, limit_col = F.col("steps"), F.col("n")
    result_df = counts_df.select(
        "doc_id",
        "n",
        tokens_in_prefix(steps_col, limit_col),
        longest_prefix_within(steps_col, limit_col),
    )
    for doc_id, n, num_tokens, max_prefix_length in result_df.collect():
        text = texts[doc_id]
        if n is None:
            assert (num_tokens, max_prefix_length) == (None, None)
        else:
            assert num_tokens == count(text[: max(n, 0)])
            assert max_prefix_length == max(
                end for end in range(len(text) + 1) if count(text[:end]) <= max(n, 0)
            )


def test_empty_table_returns_no_rows(spark):
    assert (
        count_prefix_tokens(create_documents_df(spark, []), MODEL_PATH).collect() == []
    )


def test_report_flags_texts_over_context_limit(spark, supplied):
    documents = pq.read_table(f"{supplied('sf0.001')}/documents.parquet").to_pydict()
    text_by_id = dict(zip(documents["doc_id"], documents["text"]))
    rows = queries.token_counts(spark, supplied("sf0.001")).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == {
        doc_id: count(text) for doc_id, text in text_by_id.items()
    }
    assert {row.over_limit for row in rows} == {False, True}
    for row in rows:
        assert (
            row.over_limit
            == (row.n_tokens > 4096)
            == (row.chars_within_limit < len(text_by_id[row.doc_id]))
        )
        assert count(text_by_id[row.doc_id][: row.chars_within_limit]) <= 4096


def test_bounded_cache_stays_within_capacity():
    cache = BoundedCache(str.upper, capacity=3)
    for key in map(str, range(40)):
        assert cache[f"k{key}"] == f"K{key}"
        assert len(cache) <= 3
