"""Scoring users against the whole catalogue without ever forming a row per user and movie.

The movie side of a model is cut into as many shards as it takes for each to stay within the broadcast
limit. A single shard is broadcast. With several, a shuffle gives each task one shard followed by a stream of
users; the task keeps its best movies per user, and Spark merges those short lists. Every task costs a copy of its
shard on disk, so the tasks go by the number of cores and not by that of the shuffle partitions.
"""

import copy
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.arrays import ArrowBatch
from matinee.session import (
    get_broadcast_limit,
    get_core_count,
    get_group_row_limit,
    get_parallelism,
)
from matinee.sources.scratch import materialize

Kernel = Callable[[Iterable[ArrowBatch], Any], Iterator[pa.RecordBatch]]

# Users are streamed, so one shard replica can serve this multiple of the per-task row limit.
_GROUPS_PER_COPY = 100

# Each wave multiplies the cumulative number of processed shards by this factor.
_WAVE_GROWTH_FACTOR = 4


def required_shard_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of shards needed to keep each within the broadcast limit."""
    return max(1, math.ceil(size_bytes / get_broadcast_limit(spark)))


def shard_for_movie(movie_id_col: str, count: int) -> Column:
    """Assign a movie to one of ``count`` shards by hashing its id."""
    return F.pmod(F.hash(movie_id_col), F.lit(count))


def replicate_across_shards(df: DataFrame, count: int) -> DataFrame:
    """Replicate each row once per shard, adding a ``shard`` column."""
    return df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))


def plan_shard_waves(shards: Sequence[int]) -> list[Sequence[int]]:
    """Split the shards into exponentially growing waves, starting with a single shard."""
    waves, offset = [], 0
    while offset < len(shards):
        waves.append(shards[offset : max(_WAVE_GROWTH_FACTOR * offset, 1)])
        offset += len(waves[-1])
    return waves


class MovieShards:
    """A model's movie-side table, sharded for co-location with user rows.

    Args:
        df: The movie-side rows, with a ``shard`` column.
        count: The result of :func:`required_shard_count` for an upper bound on the table's size.
        prepare: Converts the rows of one shard into the arrays passed to kernels.
        max_user_rows: An upper bound on the rows and array elements that are scored against one shard.
    """

    def __init__(
        self,
        df: DataFrame,
        count: int,
        prepare: Callable[[pa.Table], Any],
        max_user_rows: int,
    ) -> None:
        spark = df.sparkSession
        self.count = self._span = count
        self._prepare = prepare
        self._blocks = math.ceil(
            max(
                get_core_count(spark) / count,
                max_user_rows / (_GROUPS_PER_COPY * get_group_row_limit(spark)),
            )
        )
        if count == 1:
            self._broadcast = spark.sparkContext.broadcast(
                _CompressedPickle(prepare(df.drop("shard").toArrow()))
            )
        else:
            self._pieces = materialize(
                df.mapInArrow(_serialize_shard_batches, "shard int, piece binary"),
                "movie-shards",
            )

    def only(self, shards: Sequence[int]) -> "MovieShards":
        """Return a copy restricted to these consecutive shards, for jobs whose rows target no others."""
        subset = copy.copy(self)
        subset._pieces = self._pieces.filter(
            F.col("shard").between(shards[0], shards[-1])
        )
        subset._blocks = max(
            self._blocks,
            math.ceil(get_core_count(self._pieces.sparkSession) / len(shards)),
        )
        subset._span = shards[-1] - shards[0] + 1
        return subset

    def apply(
        self, users: DataFrame, kernel: Kernel, schema: str, key: str = "user_id"
    ) -> DataFrame:
        """Run ``kernel`` on user batches and their prepared shard. ``users`` needs ``key`` and ``shard`` columns."""
        if self.count > 1:
            return self._apply_to_shards(users, kernel, schema, key)
        broadcast = self._broadcast
        num_partitions = get_parallelism(users.sparkSession)
        # Spark would skip a plain repartition of rows already partitioned by the key, then coalesce them into few tasks.
        repartitioned = users.repartitionById(
            num_partitions, F.pmod(F.hash(key), F.lit(num_partitions))
        )
        return repartitioned.mapInArrow(
            lambda batches: kernel(batches, broadcast.value), schema
        )

    def _apply_to_shards(
        self, users: DataFrame, kernel: Kernel, schema: str, key: str
    ) -> DataFrame:
        prepare = self._prepare
        tasks_per_shard = self._blocks

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_chunks = []
            for batch in batches:
                shard_chunks += [
                    pa.ipc.open_stream(chunk.as_buffer()).read_all()
                    for chunk in batch["piece"].drop_null()
                ]
                if shard_chunks and batch["piece"].null_count:
                    user_batches = (
                        rows.filter(rows["piece"].is_null())
                        for rows in chain([batch], batches)
                    )
                    yield from kernel(
                        user_batches,
                        prepare(pa.concat_tables(shard_chunks).combine_chunks()),
                    )

        first_task = F.col("shard") * tasks_per_shard
        replicas = self._pieces.withColumn(
            "task", F.explode(F.sequence(first_task, first_task + tasks_per_shard - 1))
        )
        return (
            users.withColumn(
                "task", first_task + F.pmod(F.hash(key), F.lit(tasks_per_shard))
            )
            .unionByName(replicas, allowMissingColumns=True)
            .repartitionById(self._span * tasks_per_shard, "task")
            .sortWithinPartitions(F.col("piece").isNull())
            .mapInArrow(process_partition, schema)
        )


def merge_top_n_lists(partial_lists: DataFrame, order_by: str) -> DataFrame:
    """Merge the partial lists for each variant and user, keeping the best ``top_n`` entries.

    ``order_by`` holds the ascending sort keys, as SQL expressions over ``entry.movie_id`` and ``entry.score``.
    """
    entries = "zip_with(movie_ids, scores, (id, score) -> struct(id AS movie_id, score AS score))"
    ranked = f"sort_array(flatten(collect_list(transform({entries}, entry -> struct({order_by}, entry AS entry)))))"
    return (
        partial_lists.groupBy("variant", "user_id", "top_n")
        .agg(F.expr(f"slice({ranked}, 1, greatest(top_n, 0)).entry AS best"))
        .selectExpr(
            "variant",
            "user_id",
            "top_n",
            "best.movie_id AS movie_ids",
            "best.score AS scores",
        )
    )


class _CompressedPickle:
    """A compressed wrapper that unpickles to its value. Spark stores broadcast pickles as is on each node's disk."""

    def __init__(self, value: Any) -> None:
        buffers = []
        self._outline = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
        self._buffers = [_CompressedBuffer(buffer.raw()) for buffer in buffers]

    def __reduce__(self) -> tuple:
        return partial(pickle.loads, buffers=self._buffers), (self._outline,)


class _CompressedBuffer:
    def __init__(self, content: memoryview) -> None:
        self._arguments = (
            pa.compress(content, "zstd", asbytes=True),
            len(content),
            "zstd",
        )

    def __reduce__(self) -> tuple:
        return pa.decompress, self._arguments


def _serialize_shard_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one binary value per shard, so replicating a shard moves bytes rather than rows."""
    for batch in batches:
        shards, chunks = [], []
        for shard, rows in arrays.iter_groups(batch, "shard"):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as writer:
                writer.write(rows)
            shards.append(shard)
            chunks.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            {
                "shard": pa.array(shards, pa.int32()),
                "piece": pa.array(chunks, pa.binary()),
            }
        )
