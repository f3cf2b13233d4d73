"""Tests comparing tokenization with the tokenizers library, and packing with exhaustive search and per-item best fit."""

import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matinee.llm import queries, span_cache
from matinee.llm.bin_plan import (
    BinGroup,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from matinee.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from matinee.llm.tasks import get_tokenizer_path
from matinee.llm.token_ids import pack_token_ids, unpack_token_ids
from matinee.llm.word_encoder import text_encoder
from matinee.llm.words import Spans, Words
from tests.helpers import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
)

TOKENIZER_PATH = get_tokenizer_path(queries.PACKING_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def chunk_document(doc_id, text, capacity=2048):
    ids = [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
    return [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for start in range(0, len(ids), capacity)
    ]


def min_bin_count(items, capacity, loads=()):
    if not items:
        return len(loads)
    first, *rest = items
    candidates = {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def get_bin_loads(plan):
    return sorted(
        sum(length * count for length, count in group.runs)
        for group in plan
        for _ in range(group.count)
    )


def assert_gapless(rows, capacity):
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    for expected_id, (sequence_id, pieces) in enumerate(
        groupby(sorted_rows, lambda row: row.sequence_id)
    ):
        offsets, lengths = zip(*((row.offset, row.length) for row in pieces))
        *expected_offsets, total = accumulate(lengths, initial=0)
        assert (sequence_id, list(offsets)) == (
            expected_id,
            expected_offsets,
        ) and total <= capacity


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = text_encoder(tokenizer_json)
    texts = [*EDGE_CASE_TEXTS[1:], "<|ENDOFTEXT|> J\u030c"]
    texts += [
        f"{char} A{char}b{char}{char} {char}'S 12{char}.,"
        for char in map(chr, range(0x400))
    ]
    for batch in (texts, texts[::-1], [""]):
        ids, counts = encode([text.encode() for text in batch])
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])
        ] == expected


@pytest.mark.parametrize("slot_bits", [3, 6])
@pytest.mark.parametrize("all_collide", [False, True])
def test_span_cache_returns_correct_values_despite_collisions(
    monkeypatch, all_collide, slot_bits
):
    if all_collide:
        monkeypatch.setattr(
            Spans, "hashes", lambda self: np.zeros(len(self.sizes), np.uint64)
        )
    cache = span_cache.SpanCache(np.uint8, slot_bits)
    rng = np.random.default_rng(0)
    for batch_size in rng.integers(0, 40, 50):
        keys = rng.integers(1, 30, batch_size)
        words = Words(
            [b"\x00" * (key // 2) + b"ab"[key % 2 :] for key in keys.tolist()]
        )
        spans = Spans(words.data, words.starts, words.lengths)
        values, lengths = cache.runs(
            spans,
            lambda misses: [bytes([key] * (key % 7)) for key in keys[misses].tolist()],
        )
        assert (values.tolist(), lengths.tolist()) == (
            np.repeat(keys, lengths).tolist(),
            (keys % 7).tolist(),
        )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 24) | st.integers(5, 12), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining_counts = reduce_by_dominance(Counter(items), 24)
    remaining_items = sorted(Counter(remaining_counts).elements(), reverse=True)
    assert sum(get_bin_loads(fixed_bins)) + sum(remaining_items) == sum(items) and all(
        load <= 24 for load in get_bin_loads(fixed_bins)
    )
    assert len(get_bin_loads(fixed_bins)) + min_bin_count(
        remaining_items, 24
    ) == min_bin_count(sorted(items, reverse=True), 24)


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed_bins, remaining_counts = reduce_by_dominance(
        {99: 2, 70: 3, 30: 3, 45: 1, 28: 1, 26: 1}, 100
    )
    assert fixed_bins == [
        BinGroup(2, ((99, 1),)),
        BinGroup(3, ((70, 1), (30, 1))),
        BinGroup(1, ((45, 1), (28, 1), (26, 1))),
    ]
    assert remaining_counts == {}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 12), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    assert get_bin_loads(best_fit_decreasing(Counter(items), 12)) == sorted(loads)


def test_plan_stays_compact_for_billions_of_pieces():
    histogram = {length: 10**10 // (length + 50) for length in range(1, 2049)}
    plan = plan_bins(histogram, 2048)
    assert len(plan) < 3 * 2048
    assert (
        sum(group.count for group in plan)
        < 1.001 * sum(length * n for length, n in histogram.items()) / 2048
    )


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    rows = make_edge_case_rows(5000)
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, rows), TOKENIZER_PATH, capacity=64
        ),
        capacity=64,
    )
    result = packed_df.collect()
    expected = (piece for row in rows for piece in chunk_document(*row, capacity=64))
    assert to_multiset(row[:5] for row in result) == to_multiset(
        (*metadata, len(ids), pack_token_ids(ids)) for *metadata, ids in expected
    )
    assert_gapless(result, 64)
    sequences = {
        row.sequence_id: unpack_token_ids(row.token_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length]
        == unpack_token_ids(row.token_ids)
        for row in result
    )


def test_preserves_extra_columns_with_conflicting_names(spark):
    schema = (
        "doc_id bigint, piece int, length int, rank string, row string, offset string"
    )
    packed_rows = pack_pieces(
        create_df(spark, schema, [(1, 0, 3, "a", "b", "c")] * 5), capacity=6
    ).collect()
    assert [row[3:5] for row in packed_rows] == [("a", "b")] * 5
    assert_gapless(packed_rows, 6)


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_df(
                spark,
                "doc_id bigint, piece int, length bigint",
                [(1, 0, 0), (2, 0, 9), (3, 0, None)],
            ),
            capacity=8,
        )


def test_report_sequence_count_is_near_optimal(spark, supplied):
    documents = pq.read_table(f"{supplied('sf0.001')}/documents.parquet").to_pylist()
    expected_pieces = (
        piece
        for row in documents
        for piece in chunk_document(row["doc_id"], row["text"])
    )
    result = queries.packed_pieces(spark, supplied("sf0.001")).collect()
    expected_rows = (
        (*metadata, len(ids), zlib.crc32(pack_token_ids(ids)))
        for *metadata, ids in expected_pieces
    )
    assert to_multiset(row[:5] for row in result) == to_multiset(expected_rows)
    assert_gapless(result, 2048)
    assert (
        len({row.sequence_id for row in result})
        <= sum(row.length for row in result) / 2048 + 2
    )
