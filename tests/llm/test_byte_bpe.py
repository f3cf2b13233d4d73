"""Tests for chunked byte-level BPE, using tiktoken as the reference."""

import base64
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import byte_bpe, queries
from matinee.llm.tasks import get_tokenizer_path
from matinee.llm.token_ids import pack_token_ids
from tests.helpers import create_df
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    sha256,
)

RANKS_PATH = get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE)
REFERENCE_TOKENIZER = tiktoken.Encoding(
    "whole texts",
    pat_str=byte_bpe.SPLIT_PATTERN,
    mergeable_ranks={
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(RANKS_PATH).read_bytes().splitlines())
    },
    special_tokens={},
)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.text(" \n'relsv1!é", max_size=40), st.integers(1, 9), st.integers(0, 9))
def test_merged_chunk_scans_match_full_text_split(text, chunk_size, overlap):
    split = regex.compile(byte_bpe.SPLIT_PATTERN).findall
    scans = [
        (start, split(text[start : start + chunk_size + overlap]))
        for start in range(0, max(len(text), 1), chunk_size)
    ]
    assert [
        piece for run in byte_bpe.merge_chunk_scans(scans, split) for piece in run
    ] == split(text)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"chunk_chars": 23, "overlap_chars": 9}],
    ids=["standard", "tiny chunks"],
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, sizes):
    rows = make_edge_case_rows()
    result = byte_bpe.decode(
        byte_bpe.encode(create_documents_df(spark, rows), RANKS_PATH, **sizes),
        RANKS_PATH,
    )
    expected = (
        (doc_id, REFERENCE_TOKENIZER.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, len(ids), pack_token_ids(ids), text_bytes)
        for doc_id, ids, text_bytes in expected
    )


def test_decode_preserves_partial_utf8_sequences_and_nulls(spark):
    partial_ids = REFERENCE_TOKENIZER.encode_ordinary("\U00013000")[:1]
    df = create_df(
        spark,
        "token_ids binary, decoded int",
        [(pack_token_ids(partial_ids), 1), (None, 2)],
    )
    assert to_multiset(
        byte_bpe.decode(df, RANKS_PATH).select("decoded")
    ) == to_multiset([(REFERENCE_TOKENIZER.decode_bytes(partial_ids),), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(create_documents_df(spark, []), RANKS_PATH), RANKS_PATH
        ).collect()
        == []
    )


def test_report_hashes_token_ids_and_decoded_bytes(spark, supplied):
    expected = []
    for row in pq.read_table(f"{supplied('sf0.001')}/documents.parquet").to_pylist():
        ids = REFERENCE_TOKENIZER.encode_ordinary(row["text"])
        expected.append(
            (row["doc_id"], len(ids), sha256(pack_token_ids(ids)), sha256(row["text"]))
        )
    assert to_multiset(
        queries.byte_bpe_round_trip(spark, supplied("sf0.001"))
    ) == to_multiset(expected)
