"""Aggregate the training blocks' partial sums by key and distribute the totals back to the blocks.

Each block emits a report: its ``keys`` and a row of partial ``sums`` per key. Reports are aggregated in groups of
bounded size, always in block order, so the result is deterministic across clusters and retries. The totals are
broadcast if their combined size over all passes of a fit is within the broadcast limit. Otherwise they bypass
the driver and are shuffled to the blocks that need them.
"""

import io
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.arrays import ArrowBatch
from matinee.session import get_broadcast_limit, get_core_count, get_parallelism

# (run id, block id, serialized state, totals for the block's reported keys or None).
BlockRow = tuple[int, int, pa.Buffer, np.ndarray | None]
StepFn = Callable[[Iterator[BlockRow]], Iterator[pa.RecordBatch]]

REPORT_SCHEMA = "run int, block int, part int, keys array<bigint>, sums binary"

_BLOCK_KEYS = ["run", "block"]
# Number of blocks whose reports are aggregated in one task.
_FAN_IN = 64
# Maximum bytes of reports aggregated in one task and on the driver, respectively.
_TASK_BYTES = 32 * 2**20
_DRIVER_BYTES = 3 * 2**20


def report(
    run: int, block: int, keys: np.ndarray, sums: np.ndarray, part: int = 0
) -> pa.RecordBatch:
    """Build a single-row batch matching :data:`REPORT_SCHEMA`."""
    ids = {"run": run, "block": block, "part": part}
    buffer = io.BytesIO()
    columns = {name: pa.array([value], pa.int32()) for name, value in ids.items()}
    columns["keys"] = arrays.to_list_column(keys, np.array([len(keys)]))
    np.save(buffer, sums)
    return pa.record_batch(columns | {"sums": [buffer.getvalue()]})


class Totals(ABC):
    """Per-key totals from one pass over ``blocks``, which holds a report and state row for each run and block."""

    # Number of passes that may chain cached blocks before a checkpoint truncates the lineage.
    passes_per_checkpoint: ClassVar[int]

    def __init__(self, blocks: DataFrame) -> None:
        self._blocks = blocks

    @abstractmethod
    def apply(self, step: StepFn, schema: str) -> DataFrame:
        """Call ``step`` on each partition's rows, which are grouped by block and ordered by run."""

    def release(self) -> None:
        """Free executor memory; a retry can still recompute this pass from the last checkpoint."""
        self._blocks.unpersist()


def add_reports(blocks: DataFrame, count: int, size_bytes: int, passes: int) -> Totals:
    """Aggregate the reports of ``count`` blocks per run; ``size_bytes`` bounds the size of all totals in one pass."""
    broadcast_limit = get_broadcast_limit(blocks.sparkSession)
    reports = blocks.filter(F.size("keys") > 0).drop("state")
    if size_bytes * passes > broadcast_limit:
        return JoinedTotals(blocks, reports, count)
    num_partitions = math.ceil(
        min(count, _FAN_IN) * size_bytes / min(broadcast_limit, _TASK_BYTES)
    )
    if num_partitions > 1:
        reports = reports.mapInArrow(
            lambda batches: _partition_reports(batches, num_partitions), REPORT_SCHEMA
        )
    use_tree_aggregation = count * size_bytes > min(broadcast_limit, _DRIVER_BYTES)
    while use_tree_aggregation and count > 1:
        count = math.ceil(count / _FAN_IN)
        groups = reports.withColumn("parent", F.expr(f"block DIV {_FAN_IN}")).groupBy(
            "run", "parent", "part"
        )
        reports = groups.applyInArrow(_make_merge_fn(is_last=count == 1), REPORT_SCHEMA)
    return BroadcastTotals(blocks, reports)


class BroadcastTotals(Totals):
    """Totals small enough to broadcast, which avoids shuffling the blocks."""

    passes_per_checkpoint = 10

    def __init__(self, blocks: DataFrame, reports: DataFrame) -> None:
        super().__init__(blocks)
        totals_by_run = {
            run: _sum_reports(group)
            for run, group in arrays.iter_groups(reports.toArrow(), "run")
        }
        self._broadcast = blocks.sparkSession.sparkContext.broadcast(totals_by_run)

    def apply(self, step: StepFn, schema: str) -> DataFrame:
        broadcast = self._broadcast

        def lookup_totals(row: ArrowBatch) -> np.ndarray | None:
            if not len(reported_keys := arrays.flatten_list_column(row, "keys")[0]):
                return None
            keys, totals = broadcast.value[row["run"][0].as_py()]
            return totals[np.searchsorted(keys, reported_keys)]

        def with_totals(batches: Iterable[ArrowBatch]) -> Iterator[BlockRow]:
            return (_to_block_row(row, lookup_totals(row)) for row in _rows(batches))

        return self._blocks.drop("sums").mapInArrow(
            lambda batches: step(with_totals(batches)), schema
        )

    def release(self) -> None:
        super().release()
        self._broadcast.unpersist()


class JoinedTotals(Totals):
    """Totals too large to broadcast. Each task aggregates a partition of the keys and emits each block's totals."""

    passes_per_checkpoint = 1

    def __init__(self, blocks: DataFrame, reports: DataFrame, count: int) -> None:
        super().__init__(blocks)
        spark, (size_bytes,) = (
            blocks.sparkSession,
            reports.agg(F.sum(F.length("sums"))).first(),
        )
        num_partitions = max(
            get_core_count(spark), math.ceil((size_bytes or 0) / _TASK_BYTES)
        )
        partitioned = reports.mapInArrow(
            lambda batches: _partition_reports(batches, num_partitions), REPORT_SCHEMA
        )
        block_totals = (
            partitioned.repartitionById(num_partitions, "part")
            .groupBy("part", "run")
            .applyInArrow(_replace_sums_with_totals, REPORT_SCHEMA)
        )
        self._answers = block_totals
        self._tasks = min(count, get_parallelism(spark))

    def apply(self, step: StepFn, schema: str) -> DataFrame:
        rows = self._blocks.select(*_BLOCK_KEYS, "state").unionByName(
            self._answers, allowMissingColumns=True
        )
        rows = rows.repartitionById(self._tasks, "block").sortWithinPartitions(
            "block", "run", F.isnotnull("state")
        )
        return rows.mapInArrow(lambda batches: step(_attach_totals(batches)), schema)


def _attach_totals(batches: Iterable[ArrowBatch]) -> Iterator[BlockRow]:
    """Yield each state row with the totals from the rows preceding it, sorted by key."""
    pending_totals = []
    for row in _rows(batches):
        if row["state"].null_count:
            pending_totals.append(_unpack_report(row))
        elif pending_totals:
            (keys, totals), pending_totals = (
                map(np.concatenate, zip(*pending_totals)),
                [],
            )
            yield _to_block_row(row, totals[np.argsort(keys)])
        else:
            yield _to_block_row(row, None)


def _to_block_row(row: ArrowBatch, totals: np.ndarray | None) -> BlockRow:
    return (
        row["run"][0].as_py(),
        row["block"][0].as_py(),
        row["state"][0].as_buffer(),
        totals,
    )


def _rows(batches: Iterable[ArrowBatch]) -> Iterator[ArrowBatch]:
    return (row for batch in batches for row in arrays.iter_chunks(batch, 1))


def _unpack_report(row: ArrowBatch) -> tuple[np.ndarray, np.ndarray]:
    return arrays.flatten_list_column(row, "keys")[0], np.load(
        io.BytesIO(row["sums"][0].as_py())
    )


def _sum_reports(
    reports: ArrowBatch, is_last: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and their totals. Subtotals keep double precision so that only the final sum is rounded."""
    unpacked = [
        _unpack_report(reports.slice(index, 1))
        for index in np.argsort(reports["block"], kind="stable")
    ]
    all_keys, (_, first_sums) = (
        np.unique(arrays.flatten_list_column(reports, "keys")[0]),
        unpacked[0],
    )
    totals = np.zeros((len(all_keys), first_sums.shape[1]))
    for keys, sums in unpacked:
        totals[np.searchsorted(all_keys, keys)] += sums
    return all_keys, totals.astype(first_sums.dtype) if is_last else totals


def _partition_reports(
    batches: Iterable[pa.RecordBatch], num_partitions: int
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        run, block, (keys, sums) = (
            row["run"][0].as_py(),
            row["block"][0].as_py(),
            _unpack_report(row),
        )
        partition_ids = (
            np.abs(arrays.deterministic_noise(keys, 1, seed=0, stream=0))[:, 0]
            * num_partitions
        ).astype(int)
        for part in np.unique(partition_ids):
            yield report(
                run,
                block,
                keys[partition_ids == part],
                sums[partition_ids == part],
                part,
            )


def _make_merge_fn(is_last: bool) -> Callable[[pa.Table], pa.Table]:
    def merge(reports: pa.Table) -> pa.Table:
        run, parent, part = (
            reports[name][0].as_py() for name in ("run", "parent", "part")
        )
        return pa.Table.from_batches(
            [report(run, parent, *_sum_reports(reports, is_last), part)]
        )

    return merge


def _replace_sums_with_totals(reports: pa.Table) -> pa.Table:
    """Replace the partial sums in the reports of one run and partition with the totals for their keys."""
    (all_keys, totals), block_totals = _sum_reports(reports), []
    for row in _rows([reports]):
        run = row["run"][0].as_py()
        block = row["block"][0].as_py()
        keys = arrays.flatten_list_column(row, "keys")[0]
        block_totals.append(
            report(run, block, keys, totals[np.searchsorted(all_keys, keys)])
        )
    return pa.Table.from_batches(block_totals)
