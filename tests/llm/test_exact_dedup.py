"""Tests for exact deduplication, checked against grouping by the full text."""

import pytest

from matinee.llm import queries
from matinee.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from matinee.llm.key_filter import KeyFilter
from matinee.session import BROADCAST_BYTES_KEY
from tests.helpers import assert_same_table, configured
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    run_sql,
)

LONG_TEXT = generate_text("long", 30_000)
ROWS = make_edge_case_rows() + list(
    enumerate(
        [
            LONG_TEXT,
            LONG_TEXT[:-1] + "?",
            "?" + LONG_TEXT[1:],
            "a",
            "A",
            "a ",
            *["hot"] * 200,
        ],
        start=100,
    )
)
ROWS += [(None, "hot"), *((1000 + i, f"text {i % 700}") for i in range(1200))]


def group_ids_by_text():
    ids_by_text = {}
    for doc_id, text in ROWS:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    return {
        text: sorted(ids, key=lambda x: (x is not None, x))
        for text, ids in ids_by_text.items()
    }


@pytest.fixture(params=[2**20, 1], ids=["roomy filter", "full filter"])
def any_filter(spark, request):
    with configured(spark, {BROADCAST_BYTES_KEY: request.param}):
        yield


def test_marks_one_row_per_text_as_kept(spark, any_filter):
    result = find_exact_duplicates(create_documents_df(spark, ROWS))
    assert to_multiset(
        result.select("doc_id", "keep_id", "group_size", "kept", "row")
    ) == to_multiset(
        (doc_id, ids[-1], len(ids), index == len(ids) - 1, "row")
        for ids in group_ids_by_text().values()
        for index, doc_id in enumerate(ids)
    )


def test_drop_duplicates_preserves_all_columns(spark, any_filter):
    deduplicated = drop_exact_duplicates(create_documents_df(spark, ROWS))
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert to_multiset(deduplicated) == to_multiset(
        (ids[-1], text, *CONFLICTING_COLUMNS)
        for text, ids in group_ids_by_text().items()
    )


@pytest.mark.parametrize("size", [0, 1000, 100_000])
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, size):
    key_filter = KeyFilter(spark.range(size), "id")
    df = spark.range(size + 100_000)
    assert key_filter.misses(df).filter(f"id < {size}").isEmpty()
    hit_count = key_filter.hits(df).count()
    assert (
        hit_count
        == key_filter.flag(df, "hit").filter("hit").count()
        == df.count() - key_filter.misses(df).count()
    )
    assert size <= hit_count < size + 1000


def test_report_matches_reference_sql(spark, supplied):
    data_dir = supplied("sf0.01")
    assert_same_table(
        queries.exact_copies(spark, data_dir).toArrow(),
        run_sql(queries.EXACT_DUPLICATES_SQL, data_dir),
    )
