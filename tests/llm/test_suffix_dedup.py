"""Tests for byte-level deduplication of substrings that occur in an earlier document."""

import random
import weakref

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import queries
from matinee.llm.byte_anchors import WINDOWS_PER_REGION, Anchoring
from matinee.llm.run_length_index import RunLengthIndex, Strings
from matinee.llm.suffix_dedup import remove_repeated_bytes, find_repeated_bytes
from matinee.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests.helpers import configured
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
)

# A small alphabet produces many repeats. It includes the boundary values 0x00 and 0xff.
BYTE_STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00\x01a\xff"), max_size=40).map(bytes),
    min_size=1,
    max_size=5,
)


def make_strings(texts):
    return Strings.of(pa.array(texts, pa.binary()))


def get_min_id_by_window(rows, window):
    min_ids = {}
    for doc_id, text in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ):
        for start in range(len(text) - window + 1):
            min_ids.setdefault(text[start : start + window], doc_id)
    return min_ids


def brute_force_dedup(rows, window=50):
    min_ids = get_min_id_by_window(rows, window)
    results = []
    for doc_id, text in rows:
        data = (text or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if doc_id is not None and min_ids[data[start : start + window]] < doc_id:
                is_duplicate[start : start + window] = True
        num_runs = np.count_nonzero(np.diff(is_duplicate.astype(int), prepend=0) == 1)
        results.append(
            (
                doc_id,
                len(data),
                is_duplicate.sum(),
                num_runs,
                np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return results


def make_repetitive_rows():
    """Build rows with edge cases, exact and near duplicates, a shared passage and self-repeating texts."""
    rng = random.Random(0)
    rows = make_edge_case_rows(long_words=8000)
    long_text = generate_text("long", 8000)
    passage = generate_text("passage", 20)
    rows += [(100 + i, generate_text("copied", 60)) for i in range(40)]
    rows += [
        (200 + i, f"{generate_text(i, 8)} {passage} {generate_text(-i, 8)}")
        for i in range(60)
    ]
    for i in range(10):
        edited_chars = list(long_text[i * 5000 : i * 5000 + 30_000])
        for offset in rng.sample(range(len(edited_chars)), 150):
            edited_chars[offset] = rng.choice("xyé")
        rows.append((300 + i, "".join(edited_chars)))
    rows += [
        (400, "a" * 40_000),
        (401, "a" * 49),
        (402, "b" + "a" * 50),
        (403, "ab" * 500),
        (404, "ba" * 30),
    ]
    return rows + [
        (-5, passage[:60]),
        (500, passage * 3),
        (501, long_text[:25]),
        (502, long_text[25:50]),
        (None, long_text),
    ]


@settings(deadline=None, max_examples=300)
@given(BYTE_STRINGS, BYTE_STRINGS, st.integers(1, 30))
def test_matching_statistics_match_naive_search(indexed_texts, query_texts, limit):
    index = RunLengthIndex(make_strings(indexed_texts))
    concatenated = b"".join(indexed_texts)
    lengths, pointers = index.matching_statistics(make_strings(query_texts), limit)
    suffixes = [
        text[start:][:limit] for text in query_texts for start in range(len(text))
    ]
    for suffix, length, offset in zip(
        suffixes, lengths, index.places(pointers), strict=True
    ):
        assert length == max(
            size
            for size in range(len(suffix) + 1)
            if any(suffix[:size] in text for text in indexed_texts)
        )
        assert concatenated[offset : offset + length] == suffix[:length]


def test_extra_duplicates_do_not_add_bwt_runs():
    text = generate_text(1, 300).encode()
    assert (
        RunLengthIndex(make_strings([text] * 50)).runs
        == RunLengthIndex(make_strings([text] * 2)).runs
        < len(text) / 2
    )


@pytest.mark.parametrize(
    "anchoring",
    [Anchoring.sparsest(50), Anchoring(50, 7), Anchoring(50, 1), Anchoring(3, 1)],
)
def test_each_window_is_in_one_block_and_equal_windows_share_anchor(anchoring):
    long_text = generate_text(1, 6000).encode()
    texts = [b"", long_text[777:], b"x" * 49, long_text, b"ab" * 20_000, long_text[:50]]
    anchor_by_window = {}
    positions = []
    for columns in anchoring.blocks(make_strings(texts)):
        for text_index, start, num_windows, anchor in zip(*columns):
            assert (
                start // WINDOWS_PER_REGION
                == (start + num_windows - 1) // WINDOWS_PER_REGION
            )
            for offset in range(start, start + num_windows):
                assert (
                    anchor_by_window.setdefault(
                        texts[text_index][offset : offset + anchoring.window], anchor
                    )
                    == anchor
                )
                positions.append((text_index, offset))
    window = anchoring.window
    assert positions == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


def test_dedup_matches_brute_force(spark):
    rows = make_repetitive_rows()
    assert to_multiset(
        remove_repeated_bytes(create_documents_df(spark, rows))
    ) == to_multiset(brute_force_dedup(rows))


@pytest.mark.parametrize(("window", "longest"), [(4, 1000), (21, 100_000)])
def test_splitting_skewed_keys_preserves_results(spark, window, longest):
    rows = [
        (doc_id, text)
        for doc_id, text in make_repetitive_rows()
        if len(text or "") <= longest
    ]
    low_limits = {
        BROADCAST_BYTES_KEY: 20_000,
        GROUP_ROWS_KEY: 20,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 300,
    }
    with configured(spark, low_limits):
        deduplicated_df = remove_repeated_bytes(
            create_documents_df(spark, rows), window, segments_per_task=5
        )
        assert to_multiset(deduplicated_df) == to_multiset(
            brute_force_dedup(rows, window)
        )


def test_match_points_to_same_bytes_in_earliest_document(spark):
    text_by_id = {
        doc_id: text
        for doc_id, text in make_repetitive_rows()
        if doc_id is not None and text
    }
    min_ids = get_min_id_by_window(text_by_id.items(), 50)
    matches = find_repeated_bytes(
        create_documents_df(spark, list(text_by_id.items()))
    ).collect()
    assert matches
    for match in matches:
        matched_bytes = text_by_id[match.key_id].encode()[match.start :][: match.length]
        assert len(matched_bytes) == match.length >= 50
        assert (
            text_by_id[match.source_id].encode()[match.source_start :][: match.length]
            == matched_bytes
        )
        assert match.source_id == min_ids[matched_bytes[:50]]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["no rows", "no windows"]
)
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert to_multiset(
        remove_repeated_bytes(create_documents_df(spark, rows))
    ) == to_multiset(brute_force_dedup(rows))


def test_report_matches_brute_force_on_supplied_documents(spark, supplied):
    table = pq.read_table(f"{supplied('sf0.01')}/documents.parquet")
    expected = brute_force_dedup(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    report_df = queries.repeats_of_earlier_documents(spark, supplied("sf0.01"))
    assert to_multiset(report_df) == to_multiset(
        (*row[:-1], sha256(row[-1])) for row in expected
    )


def test_excerpts_do_not_retain_source_buffer():
    data = np.frombuffer(b"made-up text", np.uint8).copy()
    data_ref = weakref.ref(data)
    excerpts = Strings(data, np.array([0, 12])).excerpts(
        np.array([0, 8]), np.array([4, 4])
    )
    del data
    assert data_ref() is None and excerpts.to_pylist() == [b"made", b"text"]
