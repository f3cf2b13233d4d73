"""Tests for each corpus pipeline stage, using supplied documents, injected test cases and edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from matinee.sources.scratch import materialize
from tests.faults import losing_shuffle_outputs
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    split_words,
)


@pytest.fixture(scope="module")
def folder(supplied):
    return supplied("sf0.001")


@pytest.fixture(scope="module")
def clean(folder):
    """Return high-quality texts with no word 10-gram repeated within or across them."""
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
        if row["quality"] == 1
    }
    texts, seen = [], set()
    for row in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        ngrams = list(
            zip(*(split_words(row["text"].lower())[shift:] for shift in range(10)))
        )
        if (
            row["doc_id"] in high_quality_ids
            and len(set(ngrams)) == len(ngrams) > 150
            and seen.isdisjoint(ngrams)
        ):
            texts.append(row["text"])
            seen.update(ngrams)
    return texts


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, folder, clean
):
    passage = " ".join(split_words(clean[6])[:60])
    texts = dict(enumerate(clean[:4])) | {
        4: f"{clean[4]}\n{passage}",
        5: f"{passage}\n{clean[5]}",
        10: " ".join(f"{word}$$$" for word in split_words(clean[7])),
        11: clean[0],
        12: f"{clean[1]} Appendix.",
    }
    docs_df, ids_by_stage = create_documents_df(spark, list(texts.items())), []
    for name, stage in corpus_pipeline.STAGES:
        stage_input_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, folder), name
        )
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    assert [
        before - after
        for before, after in zip([set(texts), *ids_by_stage], ids_by_stage)
    ] == [{10}, {0}, {12}, set(), set()]
    assert sorted(stage_input_df.collect()) == [
        (doc_id, clean[doc_id % 11], *CONFLICTING_COLUMNS)
        for doc_id in (1, 2, 3, 4, 5, 11)
    ]


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_each_stage_handles_edge_case_and_empty_input(spark, folder, rows):
    docs_df = create_documents_df(spark, rows)
    with ThreadPoolExecutor() as pool:
        (
            quality_filtered,
            exact_deduped,
            near_deduped,
            substring_deduped,
            packed_pieces,
        ) = pool.map(
            lambda stage: stage[1](spark, docs_df, folder).collect(),
            corpus_pipeline.STAGES,
        )
    distinct_input_rows = {(*row, *CONFLICTING_COLUMNS) for row in rows}
    assert set(quality_filtered) <= distinct_input_rows
    assert sorted(row.text or "" for row in exact_deduped) == sorted(
        {text or "" for _, text in rows}
    )
    assert (
        len(near_deduped) == len(distinct_input_rows)
        and set(near_deduped) == distinct_input_rows
    )
    assert set(substring_deduped) == {
        row for row in distinct_input_rows if rows.count(row[:2]) == 1
    }
    assert sum(row.piece == 0 for row in packed_pieces) == len(rows)


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.keep_good_documents, corpus_pipeline.cut_repeated_passages],
)
def test_plan_has_no_arrow_operators_after_stage_restores_batch_size(
    spark, folder, stage, capsys
):
    stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Arrow" not in plan


@pytest.fixture(scope="module")
def pieces(spark, folder):
    return sorted(corpus_pipeline.run(spark, folder).collect())


def test_shuffle_output_loss_does_not_change_results(spark, folder, pieces):
    with losing_shuffle_outputs(spark) as retried:
        result = corpus_pipeline.run(spark, folder).collect()
    assert retried
    assert sorted(result) == pieces


def test_end_to_end_run_packs_most_documents(folder, pieces):
    total_docs = pq.read_metadata(f"{folder}/documents.parquet").num_rows
    assert total_docs / 2 < len({row.doc_id for row in pieces}) < total_docs
    assert all(
        row.offset + row.length <= 2048 and len(row.token_ids) == 4 * row.length
        for row in pieces
    )
