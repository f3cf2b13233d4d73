"""Item-to-item similarity over the users who rated both movies.

All measures are derived from a few sums per movie pair, which together are products of the rating matrix
with itself. They are computed by block matrix multiplication: movies are hashed into tiles, and a task
aggregates one pair of tiles over one block of users. A rating is shuffled once per partner tile, a user's
movie pairs are never exploded into rows, and the raters of a popular movie are spread over all blocks.
When every rating is replicated to every tile, ratings are shuffled as serialized Arrow batches (packs),
so that the replicas are not sorted row by row.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.numeric import COMPARISON_SCALE, EPSILON, safe_divide
from matinee.operators.ratings import USER_MOVIE_KEYS, RatingSet, of_users
from matinee.operators.skew import SALT_COLUMN, Salts
from matinee.session import get_group_row_limit, get_parallelism, disable_broadcast
from matinee.sources.scratch import materialize
from matinee.validation import require_choice

MOVIE_PAIR_KEYS = ["movie_a", "movie_b"]

# Each sum runs over the co-raters and adds x**p * y**q, with x and y their ratings of the two movies.
_SUM_EXPONENTS = {
    "n": (0, 0),
    "x": (1, 0),
    "y": (0, 1),
    "xx": (2, 0),
    "yy": (0, 2),
    "xy": (1, 1),
}
_SUM_NAME_BY_EXPONENTS = {exponents: name for name, exponents in _SUM_EXPONENTS.items()}
_PRODUCT_SUMS = ["n", "xx", "yy", "xy"]

_RATING_VALUE_COLUMNS = [*USER_MOVIE_KEYS, "rating"]
_PACK_SCHEMA = "tile bigint, block bigint, pack binary"
# Approximate maximum number of ratings that a task serializes into packs at once.
_PACK_BATCH_SIZE = 2**17

_MIN_TILES = 5
_MAX_TILE_MOVIES = 2048
# Maximum number of values that a task expands or multiplies at once.
_WORKING_SET = 2**20
# Number of intermediate values needed to apply one sparse update to the totals.
_NUMBERS_PER_UPDATE = 8
# Roughly how many cells a dense matrix product fills in the time of one sparse update.
_DENSE_SPEEDUP = 200
# Roughly how many cells of a matrix are cleared and scanned in the time of sorting one sparse update.
_SORT_COST = 8
# Target number of pairs per task when joining changes to histories, as a multiple of the group row limit.
_GROUPS_PER_TASK = 4


def msd_similarity(co_raters: Column, squared_difference: Column) -> Column:
    """Compute ``1 / (1 + mean squared difference)`` from the sum of the squared rating differences."""
    return co_raters / (co_raters + F.greatest(squared_difference, F.lit(0.0)))


def _msd() -> Column:
    return msd_similarity(F.col("n"), _squared_difference())


def _squared_difference() -> Column:
    return F.expr("xx + yy - 2 * xy")


def _cosine() -> Column:
    return F.least(safe_divide(F.col("xy"), F.expr("sqrt(xx * yy)")), F.lit(1.0))


def _pearson() -> Column:
    scaled_var_x = F.expr("n * xx - x * x")
    scaled_var_y = F.expr("n * yy - y * y")
    has_variance = (scaled_var_x > F.expr("n * xx") * EPSILON) & (
        scaled_var_y > F.expr("n * yy") * EPSILON
    )
    correlation = F.try_divide(
        F.expr("n * xy - x * y"), F.sqrt(scaled_var_x * scaled_var_y)
    )
    clamped = F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0))
    return F.when(
        has_variance & (F.abs(correlation) >= 1 / COMPARISON_SCALE), clamped
    ).otherwise(0.0)


SIMILARITY_MEASURES = {"msd": _msd, "cosine": _cosine, "pearson": _pearson}


def item_similarity(ratings: RatingSet, measures: Sequence[str]) -> DataFrame:
    """Return ``co_raters`` and one column per measure for every co-rated pair ``movie_a < movie_b``.

    'msd' is ``1 / (1 + mean squared difference)``. 'cosine' and 'pearson' are 0 where undefined.
    """
    return item_similarity_for_subset(ratings.rows, ratings, measures)


def item_similarity_for_subset(
    rows: DataFrame, ratings: RatingSet, measures: Sequence[str]
) -> DataFrame:
    """Compute :func:`item_similarity` on a subset of ``ratings``, skipping pairs where both rows are ``is_passive``."""
    for measure in measures:
        require_choice("similarity", measure, SIMILARITY_MEASURES)
    sums = _aggregate_movie_pairs(
        rows, ratings, list(_SUM_EXPONENTS) if "pearson" in measures else _PRODUCT_SUMS
    )
    return sums.select(
        *MOVIE_PAIR_KEYS,
        "co_raters",
        *[SIMILARITY_MEASURES[measure]().alias(measure) for measure in measures],
    )


def squared_differences(ratings: RatingSet) -> DataFrame:
    """Return ``co_raters`` and the summed ``squared_difference`` of their ratings per pair ``movie_a < movie_b``."""
    sums = _aggregate_movie_pairs(ratings.rows, ratings, _PRODUCT_SUMS)
    return sums.select(
        *MOVIE_PAIR_KEYS, "co_raters", _squared_difference().alias("squared_difference")
    )


def updated_squared_differences(
    stored: DataFrame, merged: DataFrame, changes: DataFrame
) -> DataFrame:
    """Incrementally update :func:`squared_differences` and return only the pairs affected by ``changes``.

    ``changes`` holds ratings with their ``previous_rating``, if any. Each change is joined only to the same user's
    ``merged`` ratings, which include the changes. The resulting deltas are combined with the ``stored`` sums in
    one shuffle; the stored values are kept as ``previous_co_raters, previous_difference``.
    """
    change_flags = changes.select(
        *USER_MOVIE_KEYS, "previous_rating", F.lit(True).alias("changed")
    )
    histories = (
        of_users(merged, changes)
        .join(change_flags, USER_MOVIE_KEYS, "left")
        .selectExpr(
            "user_id",
            "movie_id AS other",
            "rating AS now",
            "if(changed, previous_rating, rating) AS before",
            "changed",
        )
    )
    new_sq_diff = F.expr("pow(rating - now, 2)")
    old_sq_diff = F.expr("pow(previous_rating - before, 2)")
    deltas = (
        _join_changes_to_histories(materialize(histories, "touched-histories"), changes)
        .filter("changed IS NULL OR movie_id < other")
        .select(
            F.least("movie_id", "other").alias("movie_a"),
            F.greatest("movie_id", "other").alias("movie_b"),
            old_sq_diff.isNull().cast("bigint").alias("co_raters"),
            (new_sq_diff - F.coalesce(old_sq_diff, F.lit(0.0))).alias(
                "squared_difference"
            ),
            F.lit(False).alias("is_stored"),
        )
    )
    (stored_raters, raters_delta), (stored_sq_diff, sq_diff_delta) = (
        [
            F.sum(F.when(F.col("is_stored") == is_stored, F.col(name)))
            for is_stored in (True, False)
        ]
        for name in ("co_raters", "squared_difference")
    )
    return (
        deltas.union(stored.withColumn("is_stored", F.lit(True)).select(deltas.columns))
        .groupBy(MOVIE_PAIR_KEYS)
        .agg(
            (F.zeroifnull(stored_raters) + raters_delta).alias("co_raters"),
            (F.zeroifnull(stored_sq_diff) + sq_diff_delta).alias("squared_difference"),
            F.zeroifnull(stored_raters).alias("previous_co_raters"),
            stored_sq_diff.alias("previous_difference"),
        )
        .filter("co_raters IS NOT NULL")
    )


def _join_changes_to_histories(histories: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each change to all ratings by the same user, sizing partitions by output pairs rather than input rows.

    A history is salted across several tasks only if its pairs alone may exceed the group row limit.
    """
    spark = histories.sparkSession
    pairs_per_user = histories.groupBy("user_id").agg(
        (F.count("*") * F.count("changed")).alias("meetings")
    )
    (num_pairs,) = pairs_per_user.agg(F.zeroifnull(F.sum("meetings"))).first()
    num_partitions = max(
        get_parallelism(spark),
        math.ceil(num_pairs / (_GROUPS_PER_TASK * get_group_row_limit(spark))),
    )
    salts = Salts.weighed(
        histories, ["user_id"], math.isqrt(get_group_row_limit(spark))
    )
    sides = salts.deal(histories, ["other"]), salts.copy(changes)
    salted, replicated = (
        side.repartition(num_partitions, "user_id", SALT_COLUMN) for side in sides
    )
    return salted.join(disable_broadcast(replicated), ["user_id", SALT_COLUMN])


def _aggregate_movie_pairs(
    rows: DataFrame, ratings: RatingSet, sums: Sequence[str]
) -> DataFrame:
    num_tiles = max(_MIN_TILES, math.ceil(ratings.movie_count / _MAX_TILE_MOVIES))
    rows_per_tile_pair = 2 * ratings.size / num_tiles + ratings.largest_count
    num_blocks = max(
        1, math.ceil(rows_per_tile_pair / (2 * get_group_row_limit(ratings.spark)))
    )
    pair_columns = {
        "movie_a": F.least("left", "right"),
        "movie_b": F.greatest("left", "right"),
    }
    return _tiled_pair_sums(rows, sums, num_tiles, num_blocks).withColumns(
        pair_columns | {"co_raters": F.col("n").cast("bigint")}
    )


def _tiled_pair_sums(
    rows: DataFrame, sums: Sequence[str], num_tiles: int, num_blocks: int
) -> DataFrame:
    """Compute ``sums`` per movie pair. Passive ratings go in separate tiles that are never paired with each other."""
    tile = F.pmod(F.xxhash64("movie_id"), F.lit(num_tiles))
    num_active_tiles = num_tiles
    if "is_passive" in rows.columns:
        tile = tile + F.when(F.col("is_passive"), num_tiles).otherwise(0)
        num_tiles = 2 * num_tiles
    rows = rows.select(
        *_RATING_VALUE_COLUMNS,
        tile.alias("tile"),
        F.pmod(F.xxhash64("user_id"), F.lit(num_blocks)).alias("block"),
    )
    is_packed = num_tiles == _MIN_TILES
    if is_packed:
        rows = rows.mapInArrow(_pack_tiles, _PACK_SCHEMA).withColumn(
            "partners", F.sequence(F.lit(0), F.lit(num_tiles - 1))
        )
    else:
        # With many tiles it is cheaper to replicate a rating only to those in which its user has rated a movie.
        rows = rows.join(
            rows.groupBy("user_id").agg(F.collect_set("tile").alias("partners")),
            "user_id",
        )

    tile_pair_id = "greatest(tile, partner) * (greatest(tile, partner) + 1) DIV 2 + least(tile, partner)"
    replicated = rows.withColumn("partner", F.explode("partners")).filter(
        F.least("tile", "partner") < num_active_tiles
    )
    cells = replicated.selectExpr(
        *(["pack"] if is_packed else _RATING_VALUE_COLUMNS),
        "tinyint(sign(tile - partner)) AS side",
        f"({tile_pair_id}) * {num_blocks} + block AS cell",
    )
    schema = "left bigint, right bigint, " + ", ".join(
        f"{name} double" for name in sums
    )
    if num_tiles * num_tiles * num_blocks < 2**31:
        # Assigning cells to partitions round-robin balances the tasks even when there are few cells.
        cells = cells.withColumn("cell", F.col("cell").cast("int"))
        cells = cells.repartitionById(get_parallelism(rows.sparkSession), "cell")
    partial_sums = cells.groupBy("cell").applyInArrow(
        lambda cell: _multiply_tiles(_unpacked(cell) if is_packed else cell, sums),
        schema,
    )
    if num_tiles > num_active_tiles:
        # A movie can be in both an active and a passive tile, so a pair may appear in either order.
        swapped = {"left": "right", "right": "left"} | {
            name: _SUM_NAME_BY_EXPONENTS[_SUM_EXPONENTS[name][::-1]] for name in sums
        }
        partial_sums = partial_sums.selectExpr(
            [
                f"if(left < right, {name}, {other}) AS {name}"
                for name, other in swapped.items()
            ]
        )
    elif num_blocks == 1:
        return partial_sums
    return partial_sums.groupBy("left", "right").agg(
        *[F.sum(name).alias(name) for name in sums]
    )


def _pack_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``tile, block, pack`` rows; a pack is a compressed Arrow stream of ratings from that tile and block."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for rows in arrays.coalesce_batches(batches, _PACK_BATCH_SIZE):
        for tile, tile_rows in arrays.iter_groups(rows, "tile"):
            for block, block_rows in arrays.iter_groups(tile_rows, "block"):
                block_rows = block_rows.select(_RATING_VALUE_COLUMNS)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink, block_rows.schema, options=options
                ) as writer:
                    writer.write(block_rows)
                yield pa.record_batch(
                    {
                        "tile": [tile],
                        "block": [block],
                        "pack": [sink.getvalue().to_pybytes()],
                    }
                )


def _unpacked(cell: pa.Table) -> pa.Table:
    """Deserialize a cell's packs into one table, tagging each rating with the ``side`` of its pack."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(pack.as_buffer(), options=options).read_all()
        for pack in cell["pack"]
    ]
    sides = np.repeat(arrays.values(cell, "side"), [table.num_rows for table in tables])
    return pa.concat_tables(tables).append_column("side", pa.array(sides))


class _Tile:
    """A sparse (CSR) rating matrix for one block of users and one tile of movies."""

    def __init__(self, cell: pa.Table, rows: np.ndarray, lengths: np.ndarray) -> None:
        movie_ids = pa.array(arrays.values(cell, "movie_id")[rows])
        self.ids = np.sort(pc.unique(movie_ids))
        self.columns = np.asarray(pc.index_in(movie_ids, pa.array(self.ids)))
        self.ratings = arrays.values(cell, "rating")[rows]
        self.lengths = lengths
        self.starts = arrays.lengths_to_offsets(self.lengths)

    def entries(self, users: np.ndarray) -> np.ndarray:
        return arrays.concat_ranges(self.starts[users], self.lengths[users])

    def dense(self, users: np.ndarray, exponent: int) -> np.ndarray:
        entries = self.entries(users)
        result = np.zeros((len(users), len(self.ids)))
        result[arrays.owners(self.lengths[users]), self.columns[entries]] = (
            self.ratings[entries] ** exponent
        )
        return result


def _unpack_tiles(cell: pa.Table) -> tuple[_Tile, _Tile]:
    """Build a cell's left and right tiles column by column; a tile paired with itself is stored only once."""
    order, user_offsets = _group_by_user(arrays.values(cell, "user_id"))
    side = arrays.values(cell, "side")[order]
    side_masks = (side < 0, side > 0) if side.any() else (side == 0,)
    tiles = [
        _Tile(cell, order[mask], np.add.reduceat(mask, user_offsets))
        for mask in side_masks
    ]
    return tiles[0], tiles[-1]


def _group_by_user(user_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices sorted by user, and each user's start offset in that order."""
    order = np.argsort(user_ids)
    sorted_ids = user_ids[order]
    return order, np.flatnonzero(np.append(True, sorted_ids[1:] != sorted_ids[:-1]))


def _multiply_tiles(cell: pa.Table, sums: Sequence[str]) -> pa.Table:
    """Compute the sums for one tile pair, using sparse updates for short histories and dense products for long ones.

    Tiles with few co-ratings use sort-based aggregation, which avoids allocating a matrix of all their pairs.
    """
    left, right = _unpack_tiles(cell)
    num_pairs = len(left.ids) * len(right.ids)
    update_counts = left.lengths * right.lengths

    def compute_products(users: np.ndarray) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        entry_users = np.repeat(users, left.lengths[users])
        left_idx = np.repeat(left.entries(users), right.lengths[entry_users])
        right_idx = right.entries(entry_users)
        x = left.ratings[left_idx]
        y = right.ratings[right_idx]
        flat_indices = (
            left.columns[left_idx] * np.int64(len(right.ids)) + right.columns[right_idx]
        )
        return flat_indices, (x**p * y**q for p, q in map(_SUM_EXPONENTS.get, sums))

    def to_table(pair_indices: np.ndarray, totals: Iterable[np.ndarray]) -> pa.Table:
        left_idx, right_idx = np.divmod(pair_indices, len(right.ids))
        table = pa.table(
            {"left": left.ids[left_idx], "right": right.ids[right_idx]}
            | dict(zip(sums, totals))
        )
        return table.filter(left_idx < right_idx) if left is right else table

    if 0 < update_counts.sum() <= min(_WORKING_SET, num_pairs // _SORT_COST):
        flat_indices, summands = compute_products(np.arange(len(update_counts)))
        pair_indices, inverse = np.unique(flat_indices, return_inverse=True)
        return to_table(
            pair_indices, (np.bincount(inverse, summand) for summand in summands)
        )

    totals = {name: np.zeros(num_pairs) for name in sums}
    use_dense = update_counts * _DENSE_SPEEDUP > num_pairs
    for users in _batches(
        np.flatnonzero(~use_dense),
        _NUMBERS_PER_UPDATE * (update_counts + left.lengths)[~use_dense],
    ):
        flat_indices, summands = compute_products(users)
        for name, summand in zip(sums, summands):
            np.add.at(totals[name], flat_indices, summand)

    for users in _batches(
        np.flatnonzero(use_dense),
        np.full(use_dense.sum(), len(left.ids) + len(right.ids)),
    ):
        for name in sums:
            p, q = _SUM_EXPONENTS[name]
            totals[name] += (left.dense(users, p).T @ right.dense(users, q)).ravel()

    pair_indices = np.flatnonzero(totals["n"])
    return to_table(pair_indices, (total[pair_indices] for total in totals.values()))


def _batches(users: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
    return [users[span] for span in arrays.split_by_cost(costs, _WORKING_SET)]
