"""Tests for Python worker memory management across tasks."""

import pyarrow as pa

from matinee.llm import tasks


def test_task_releases_memory_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(tasks, "release_free_memory", lambda: events.append("released"))
    for batch in tasks.split_batches_by_bytes(
        [pa.record_batch({"text": [text]}) for text in "ab"]
    ):
        events += batch["text"].to_pylist()
    assert events == ["a", "b", "released"]


def test_split_batches_respects_size_limit_and_preserves_rows():
    texts = [f"{i:01000}" for i in range(100)]
    batches = list(
        tasks.split_batches_by_bytes(
            [pa.record_batch({"text": texts})], size_bytes=10_000
        )
    )
    assert max(map(len, batches)) <= 10
    assert pa.Table.from_batches(batches)["text"].to_pylist() == texts


def test_worker_singleton_is_built_once_and_releases_temporary_memory(
    spark, monkeypatch
):
    events = []
    monkeypatch.setattr(tasks, "release_free_memory", lambda: events.append("released"))
    get_singleton = tasks.broadcast_worker_singleton(
        spark, "words", lambda data: events.append("built") or data.upper()
    )
    assert get_singleton() == get_singleton() == "WORDS"
    assert events == ["released", "built", "released"]
