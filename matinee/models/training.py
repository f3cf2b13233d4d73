"""Data-parallel training that alternates between updating user and shared (movie or feature) parameters.

Every update uses sums over all ratings of a user or shared parameter, so the partitioning of ratings into blocks
affects a fit only through rounding. In each *round*, user parameters are updated once per epoch within their blocks.
The blocks then report partial sums for the shared parameters, and all apply the same update from the totals. Partial
sums for users whose history spans multiple blocks are aggregated the same way, at the cost of an extra pass per epoch.

Throughout the fit, each block caches its ratings in one row and its parameters in one additional row per run, so
ratings are shuffled once and only sums are exchanged afterwards. Runs share passes as long as their combined
parameters fit within a per-core size limit; otherwise they are trained in sequential groups.
"""

import copy
import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.models.layout import BlockLayout
from matinee.models.totals import REPORT_SCHEMA, BlockRow, Totals, add_reports, report
from matinee.operators.ratings import RatingSet
from matinee.session import (
    run_concurrently,
    get_core_count,
    get_group_row_limit,
    get_parallelism,
)
from matinee.sources.scratch import checkpoint, materialize

_PARTITIONS_PER_CORE = 16
# Task startup costs about as much as one pass over a block, so blocks share tasks once every core has one.
_BLOCKS_PER_TASK = 4
# Maximum bytes of user parameters per core, across all runs that are trained together.
_STATE_BYTES_PER_CORE = 64 * 2**20

# Sentinel run id for a block's ratings row, so that it sorts before the per-run rows.
_RATINGS_RUN_ID = -1
_EMPTY_REPORT = np.empty(0, np.int64), np.empty(0)

_STATE_SCHEMA = f"{REPORT_SCHEMA}, state binary"
_VECTOR_SCHEMA = "variant int, bias double, factors array<float>"


class UserBlock(ABC):
    """The ratings and parameters of one block of users. A parameter row is a bias followed by factors.

    Attributes:
        user_ids: The block's user ids, in ascending order.
        lengths: The number of ratings that each user has in the block.
        is_split: Whether each user's history spans multiple blocks; set during fitting.
        users: The parameters of each user.
        keys: The ids of the shared parameters that the block needs, in ascending order.
        shared: The block's local copy of those parameters.
    """

    epochs_per_round: ClassVar[int]
    summary_columns: ClassVar[Sequence[str]] = ()
    # Per-run attributes that are persisted between passes; all others are the same for every run.
    run_state: ClassVar[Sequence[str]] = ("users", "shared")

    user_ids: np.ndarray
    lengths: np.ndarray
    is_split: np.ndarray
    users: np.ndarray
    keys: np.ndarray
    shared: np.ndarray

    @abstractmethod
    def __init__(self, rows: pa.Table) -> None:
        """Build the block from all input rows assigned to it."""

    @staticmethod
    @abstractmethod
    def sum_bytes(settings: Any) -> int:
        """Return the size in bytes of one row of sums."""

    @staticmethod
    @abstractmethod
    def user_bytes(settings: Any) -> int:
        """Return the size in bytes of the per-user state that a run persists between passes."""

    def prepare(self, common: Any) -> None:
        """Compute data that all runs use in a pass but is not worth storing, given the fit's ``common`` input."""

    @abstractmethod
    def start(self, settings: Any) -> None:
        """Initialize the parameters of a run."""

    @abstractmethod
    def user_sums(self, settings: Any, epoch: int) -> np.ndarray:
        """Return the block's partial sums for an epoch's user update, one row per user."""

    @abstractmethod
    def step_users(
        self, settings: Any, selection: np.ndarray | slice, totals: np.ndarray
    ) -> None:
        """Update the selected users' parameters from their :meth:`user_sums` aggregated over all blocks."""

    @abstractmethod
    def shared_sums(self, settings: Any, epochs: range) -> np.ndarray:
        """Return the block's partial sums for the shared update after a round of ``epochs``, one row per key."""

    @abstractmethod
    def step_shared(self, settings: Any, totals: np.ndarray) -> None:
        """Update the shared parameters from their :meth:`shared_sums` aggregated over all blocks."""

    def summarize(self) -> dict[str, np.ndarray]:
        """Return the ``summary_columns`` to save with each user's final parameters."""
        return {}


class FittedParameters(NamedTuple):
    """The user and shared parameters produced by a fit.

    Attributes:
        users: ``variant, user_id, support, bias, factors`` and the block type's summary columns.
        shared: ``variant, key, bias, factors``.
    """

    users: DataFrame
    shared: DataFrame


class _TrainingPass(NamedTuple):
    """Block-local work between two aggregations: user updates for some epochs, optionally ending a round."""

    user_epochs: range
    ends_round: range | None


class TrainingSet(NamedTuple):
    """The training data and block layout for a fit.

    Attributes:
        rows: The input rows, assigned to blocks by ``layout``; after :meth:`stored`, one row per block.
        source: The ratings that the rows were derived from.
        key_count: An upper bound on the number of shared parameters.
        common: A value passed to :meth:`UserBlock.prepare`, such as a broadcast variable.
    """

    block_type: type[UserBlock]
    rows: DataFrame
    layout: BlockLayout
    source: RatingSet
    key_count: int
    common: Any = None
    is_stored: bool = False

    def stored(self) -> "TrainingSet":
        """Return a copy with its blocks built and checkpointed, so repeated fits shuffle the ratings only once."""
        block_type = self.block_type
        blocks = self.per_block(lambda rows: [_build_ratings_row(block_type, rows)])
        return self._replace(rows=checkpoint(blocks), is_stored=True)

    def per_block(
        self, block_fn: Callable[[pa.Table], Iterable[pa.RecordBatch]]
    ) -> DataFrame:
        """Apply ``block_fn`` to each block's input rows and return the resulting state rows."""
        spark = self.rows.sparkSession
        num_blocks = self.layout.blocks
        tasks_per_core = math.ceil(
            num_blocks / (_BLOCKS_PER_TASK * get_core_count(spark))
        )
        num_partitions = min(
            num_blocks,
            tasks_per_core * get_core_count(spark),
            _PARTITIONS_PER_CORE * get_parallelism(spark),
        )
        by_block = self.rows.repartitionById(num_partitions, "block").groupBy("block")
        return by_block.applyInArrow(
            lambda rows: pa.Table.from_batches(block_fn(rows)), _STATE_SCHEMA
        )


def fit_blocks(training: TrainingSet, variants: Sequence[Any]) -> FittedParameters:
    """Fit every variant. Each must define ``epochs``; variants that differ only in it are snapshots of one run."""
    groups = _plan_variant_groups(training, variants)
    if len(groups) > 1 and not training.is_stored:
        training = training.stored()
    results = [
        snapshot for group in groups for snapshot in _fit_variant_group(training, group)
    ]
    users, shared = (reduce(DataFrame.union, tables) for tables in zip(*results))
    return FittedParameters(
        (
            _deduplicate_split_users(users, training.block_type)
            if training.layout.split_users
            else users
        ),
        shared,
    )


def max_variants_per_model(ratings: RatingSet) -> int:
    """Return how many variants, at one vector per user each, fit within the group row limit on every core."""
    return max(
        1,
        get_core_count(ratings.spark)
        * get_group_row_limit(ratings.spark)
        // max(ratings.user_estimate, 1),
    )


def _fit_variant_group(
    training: TrainingSet, variants: dict[int, Any]
) -> list[list[DataFrame]]:
    """Train a group of variants, keyed by id, in shared passes and return their parameter snapshots."""
    block_type, rows, layout, _, key_count, common, is_stored = training
    spark = rows.sparkSession
    runs, snapshots = _plan_runs(variants, block_type.epochs_per_round)
    passes = _plan_passes(
        max(run.epochs for run in runs),
        block_type.epochs_per_round,
        layout.split_users > 0,
    )
    tasks = _Tasks(block_type, runs, passes, common)
    bytes_per_key = sum(8 + block_type.sum_bytes(run) for run in runs)
    if is_stored:
        state = rows.mapInArrow(lambda batches: tasks.start(batches), _STATE_SCHEMA)
    else:
        state = training.per_block(
            lambda block: tasks.start([_build_ratings_row(block_type, block)])
        )

    results, prev_totals = [], None
    try:
        for index, (_, ends_round) in enumerate(passes):
            if prev_totals is not None:
                state = prev_totals.apply(
                    partial(tasks.resume, index=index), _STATE_SCHEMA
                )
            has_short_lineage = (
                index % prev_totals.passes_per_checkpoint if prev_totals else is_stored
            )
            state = state.persist() if has_short_lineage else checkpoint(state)
            num_reported_keys = key_count if ends_round else layout.split_users
            totals = add_reports(
                state, layout.blocks, bytes_per_key * num_reported_keys, len(passes)
            )
            if prev_totals is not None:
                prev_totals.release()
            if ends_round in snapshots:
                results.append(
                    _snapshot_parameters(spark, totals, tasks, snapshots[ends_round])
                )
            prev_totals = totals
    finally:
        state.unpersist()
        if prev_totals is not None:
            prev_totals.release()
    return results


def _deduplicate_split_users(
    users: DataFrame, block_type: type[UserBlock]
) -> DataFrame:
    """Merge each split user's identical parameter copies into one row, summing support and summary columns."""
    sums = [
        F.sum(name).alias(name) for name in ("support", *block_type.summary_columns)
    ]
    merged = (
        users.filter("is_split")
        .groupBy("variant", "user_id")
        .agg(*_first_block_parameters(), *sums)
    )
    return users.filter("NOT is_split").select(merged.columns).union(merged)


def _first_block_parameters() -> list[Column]:
    return [F.min_by(name, "block").alias(name) for name in ("bias", "factors")]


def _plan_variant_groups(
    training: TrainingSet, variants: Sequence[Any]
) -> list[dict[int, Any]]:
    """Group variants, keyed by id, without splitting runs. Each group fits the state size limit or is a single run."""
    runs, snapshots = _plan_runs(
        dict(enumerate(variants)), training.block_type.epochs_per_round
    )
    num_users = training.source.user_estimate if len(runs) > 1 else 1
    run_bytes = max(num_users, 1) * max(map(training.block_type.user_bytes, runs))
    runs_per_group = max(
        1,
        _STATE_BYTES_PER_CORE * get_core_count(training.rows.sparkSession) // run_bytes,
    )
    groups = {}
    for variant, run in sorted(
        entry for run_of in snapshots.values() for entry in run_of.items()
    ):
        groups.setdefault(run // runs_per_group, {})[variant] = variants[variant]
    return list(groups.values())


def _plan_runs(
    variants: dict[int, Any], epochs_per_round: int
) -> tuple[list, dict[range, dict[int, int]]]:
    """Return each run's settings and, per round, a variant-to-run mapping of the variants that finish in it."""
    run_ids, runs, snapshots = {}, {}, {}
    for variant, settings in variants.items():
        # A variant that stops in the middle of a round cannot share its run with a longer one.
        run_key = (
            settings
            if settings.epochs % epochs_per_round
            else replace(settings, epochs=epochs_per_round)
        )
        run = run_ids.setdefault(run_key, len(run_ids))
        runs[run] = max(
            runs.get(run, settings), settings, key=lambda candidate: candidate.epochs
        )
        snapshots.setdefault(
            _split_into_rounds(settings.epochs, epochs_per_round)[-1], {}
        )[variant] = run
    return list(runs.values()), snapshots


def _plan_passes(
    epochs: int, epochs_per_round: int, has_split_users: bool
) -> list[_TrainingPass]:
    passes = []
    for round_epochs in _split_into_rounds(epochs, epochs_per_round):
        if has_split_users:
            passes += [
                *(
                    _TrainingPass(range(epoch, epoch + 1), None)
                    for epoch in round_epochs
                ),
                _TrainingPass(range(0), round_epochs),
            ]
        else:
            passes.append(_TrainingPass(round_epochs, round_epochs))
    return passes


def _split_into_rounds(epochs: int, epochs_per_round: int) -> list[range]:
    return [
        range(start, start + epochs_per_round)
        for start in range(0, epochs, epochs_per_round)
    ]


def _snapshot_parameters(
    spark: SparkSession, totals: Totals, tasks: "_Tasks", run_of: dict[int, int]
) -> list[DataFrame]:
    """Materialize the user and shared parameters of the variants that have finished training."""
    summary_fields = "".join(
        f", {name} double" for name in tasks.block_type.summary_columns
    )
    user_schema = f"{_VECTOR_SCHEMA}, block int, user_id bigint, is_split boolean, support bigint{summary_fields}"
    users = totals.apply(partial(tasks.export_users, run_of=run_of), user_schema)
    replicas = totals.apply(
        partial(tasks.export_shared, run_of=run_of),
        f"{_VECTOR_SCHEMA}, block int, key bigint",
    )
    shared = replicas.groupBy("variant", "key").agg(*_first_block_parameters())
    return run_concurrently(
        spark,
        partial(materialize, users, "user-vectors"),
        partial(materialize, shared, "key-vectors"),
    )


@dataclass(frozen=True)
class _Tasks:
    """Executor-side operations that initialize a block, run a training pass on it, or export its parameters."""

    block_type: type[UserBlock]
    runs: Sequence[Any]
    passes: Sequence[_TrainingPass]
    common: Any

    def start(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, state in (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["state"])
        ):
            ratings = self._load(state.as_buffer())
            yield _build_state_row(
                _RATINGS_RUN_ID, block_id, _EMPTY_REPORT, state.as_py()
            )
            for run, settings in enumerate(self.runs):
                block = copy.copy(ratings)
                block.start(settings)
                yield self._work(run, block_id, block, self.passes[0])

    def resume(self, rows: Iterator[BlockRow], index: int) -> Iterator[pa.RecordBatch]:
        completed_round = self.passes[index - 1].ends_round
        for run, block_id, state, totals in rows:
            if run == _RATINGS_RUN_ID:
                ratings = self._load(state)
                yield _build_state_row(run, block_id, _EMPTY_REPORT, state.to_pybytes())
            elif not completed_round or completed_round.stop < self.runs[run].epochs:
                block = self._stepped(
                    ratings, run, state, totals, round_ended=bool(completed_round)
                )
                yield self._work(run, block_id, block, self.passes[index])

    def export_users(
        self, rows: Iterator[BlockRow], run_of: dict[int, int]
    ) -> Iterator[pa.RecordBatch]:
        for variant, block_id, block in self._finished(rows, run_of):
            user_columns = {
                "user_id": block.user_ids,
                "is_split": block.is_split,
                "support": block.lengths,
            }
            yield pa.record_batch(
                _to_vector_columns(variant, block_id, block.users)
                | user_columns
                | block.summarize()
            )

    def export_shared(
        self, rows: Iterator[BlockRow], run_of: dict[int, int]
    ) -> Iterator[pa.RecordBatch]:
        for variant, block_id, block in self._finished(rows, run_of):
            yield pa.record_batch(
                _to_vector_columns(variant, block_id, block.shared)
                | {"key": block.keys}
            )

    def _work(
        self, run: int, number: int, block: UserBlock, training_pass: _TrainingPass
    ) -> pa.RecordBatch:
        settings, sums = self.runs[run], _EMPTY_REPORT
        unsplit_users = ~block.is_split if block.is_split.any() else slice(None)
        for epoch in range(
            training_pass.user_epochs.start,
            min(training_pass.user_epochs.stop, settings.epochs),
        ):
            local_sums = block.user_sums(settings, epoch)
            block.step_users(settings, unsplit_users, local_sums[unsplit_users])
            sums = block.user_ids[block.is_split], local_sums[block.is_split]
        if training_pass.ends_round:
            epochs = range(
                training_pass.ends_round.start,
                min(training_pass.ends_round.stop, settings.epochs),
            )
            sums = block.keys, block.shared_sums(settings, epochs)
        return _build_state_row(
            run,
            number,
            sums,
            pickle.dumps({name: getattr(block, name) for name in block.run_state}),
        )

    def _finished(
        self, rows: Iterator[BlockRow], run_of: dict[int, int]
    ) -> Iterator[tuple[int, int, UserBlock]]:
        for run, block_id, state, totals in rows:
            if run == _RATINGS_RUN_ID:
                ratings = self._load(state)
            for variant in (variant for variant in run_of if run_of[variant] == run):
                yield variant, block_id, self._stepped(
                    ratings, run, state, totals, round_ended=True
                )

    def _stepped(
        self,
        ratings: UserBlock,
        run: int,
        state: pa.Buffer,
        totals: np.ndarray | None,
        round_ended: bool,
    ) -> UserBlock:
        """Restore a run's block from its state and apply the update deferred until the totals were available."""
        block = copy.copy(ratings)
        vars(block).update(pickle.loads(state))
        if totals is not None and round_ended:
            block.step_shared(self.runs[run], totals)
        elif totals is not None:
            block.step_users(self.runs[run], block.is_split, totals)
        return block

    def _load(self, state: pa.Buffer) -> UserBlock:
        ratings = object.__new__(self.block_type)
        vars(ratings).update(pickle.loads(state))
        ratings.prepare(self.common)
        return ratings


def _build_ratings_row(block_type: type[UserBlock], rows: pa.Table) -> pa.RecordBatch:
    ratings = block_type(rows)
    ratings.is_split = np.isin(
        ratings.user_ids, rows["user_id"].filter(rows["is_split"])
    )
    return _build_state_row(
        _RATINGS_RUN_ID,
        rows["block"][0].as_py(),
        _EMPTY_REPORT,
        pickle.dumps(vars(ratings)),
    )


def _build_state_row(
    run: int, number: int, sums: tuple[np.ndarray, np.ndarray], state: bytes
) -> pa.RecordBatch:
    return report(run, number, *sums).append_column("state", pa.array([state]))


def _to_vector_columns(
    variant: int, number: int, parameters: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    return {
        "variant": np.full(len(parameters), variant, np.int32),
        "bias": parameters[:, 0].astype(np.float64),
        "factors": arrays.matrix_to_column(parameters[:, 1:]),
        "block": np.full(len(parameters), number, np.int32),
    }
