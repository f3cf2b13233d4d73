"""Joins for skewed data, where one key holds a large share of the rows.

The large side gets a *salt*, a hash of columns that vary within a key, and the join runs on key and salt.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.session import (
    max_broadcast_rows,
    fits_broadcast,
    get_group_row_limit,
    get_parallelism,
    disable_broadcast,
)

SALT_COLUMN = "_salt"
_USED_SALT_COLUMN = "_used_salt"

# The salts that a key uses are stored as a bitmask, which must fit in one positive long.
_NUM_SALTS = 63

# Key frequencies are estimated from a sample with this many rows per salt, which measures a salt's load to about 3%.
_SAMPLES_PER_SALT = 1000


@dataclass(frozen=True)
class Salts:
    """The number of salts assigned to each join key.

    Attributes:
        usual: The default number of salts, for keys that are not in ``hot``.
        hot: ``_hot_key, _hot_salts``: the hashes and salt counts of hot keys, capped at the broadcast limit.
    """

    keys: Sequence[str]
    usual: int = 1
    hot: DataFrame | None = None

    @classmethod
    def weighed(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_salt: int
    ) -> "Salts":
        """Sample ``rows`` to detect hot keys, and assign each key one salt per ``rows_per_salt`` rows.

        If there are more hot keys than can be broadcast, all unlisted keys get as many salts as the
        most frequent of them needs.
        """
        spark = rows.sparkSession
        fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
        sample = rows.select(F.xxhash64(*keys).alias("_hot_key")).sample(
            fraction, seed=0
        )
        salt_count = (
            F.ceil(F.count("*") / (fraction * rows_per_salt))
            .cast("int")
            .alias("_hot_salts")
        )
        hot_keys = sample.groupBy("_hot_key").agg(salt_count).filter("_hot_salts > 1")
        broadcast_limit = max_broadcast_rows(spark)
        top_keys = (
            hot_keys.orderBy(F.desc("_hot_salts")).limit(broadcast_limit + 1).toArrow()
        )
        default_count = (
            top_keys["_hot_salts"][broadcast_limit].as_py()
            if top_keys.num_rows > broadcast_limit
            else 1
        )
        broadcast_keys = top_keys.slice(0, broadcast_limit)
        return cls(
            keys,
            default_count,
            spark.createDataFrame(broadcast_keys) if broadcast_keys.num_rows else None,
        )

    def deal(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salts in :data:`SALT_COLUMN` by hashing ``spread_by``."""
        salt = F.pmod(F.xxhash64(*spread_by), F.col(SALT_COLUMN)).cast("int")
        return self._with_counts(rows).withColumn(SALT_COLUMN, salt)

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once for each of its key's salts."""
        return self._with_counts(lookup).withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.col(SALT_COLUMN) - 1))
        )

    def _with_counts(self, rows: DataFrame) -> DataFrame:
        if self.hot is None:
            return rows.withColumn(SALT_COLUMN, F.lit(self.usual))
        joined = rows.join(
            F.broadcast(self.hot), F.xxhash64(*self.keys) == F.col("_hot_key"), "left"
        )
        return joined.withColumn(
            SALT_COLUMN, F.coalesce("_hot_salts", F.lit(self.usual))
        ).drop("_hot_key", "_hot_salts")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    spread_by: Sequence[str],
    size: int,
    numbers_per_row: int = 2,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a batch or streaming DataFrame to a much smaller ``lookup`` of ``size`` rows.

    The lookup is broadcast if it fits; otherwise this falls back to :func:`skew_join`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup.sparkSession, size, numbers_per_row):
        return rows.join(F.broadcast(lookup), keys, how)
    return skew_join(rows, lookup, keys, spread_by, how)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting ``rows`` so that no (key, salt) group greatly exceeds the group row limit.

    An extra pass over ``rows`` detects the hot keys, and only their lookup rows are replicated. The keys
    of a stream cannot be counted in advance, so they all get the same number of salts.
    """
    salts = (
        Salts(keys, _NUM_SALTS)
        if rows.isStreaming
        else Salts.weighed(rows, keys, get_group_row_limit(lookup.sparkSession))
    )
    return _join_on_salt(salts.deal(rows, spread_by), salts.copy(lookup), keys, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    salts: str | None = None,
) -> DataFrame:
    """Run a salted join with a ``lookup`` of any size that has few rows per key.

    Each lookup row is replicated only to the salts that its key uses. Finding those takes a second pass over
    ``rows``, unless the lookup already has the :func:`used_salts_agg` bitmask in the column ``salts``. If the
    shuffle parallelism exceeds the number of salts, an extra pass estimates the size of each salted group and
    splits those above the group row limit.
    """
    rows = with_salt(rows, spread_by)
    if salts is None:
        lookup = lookup.join(rows.groupBy(*keys).agg(used_salts_agg()), list(keys))
    else:
        lookup = lookup.withColumn("_salts", F.col(salts))
    return _join_on_used_salts(rows, lookup, keys, spread_by, how)


def with_group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    stats: Sequence[Column],
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without shuffling a whole group to one task.

    Groups that have a null key or fail ``having`` are dropped. ``rows`` is scanned as in :func:`salted_join`.
    """
    rows = with_salt(rows, spread_by)
    groups = rows.groupBy(*keys).agg(used_salts_agg(), *stats)
    return _join_on_used_salts(
        rows,
        groups if having is None else groups.filter(having),
        keys,
        spread_by,
        "inner",
    )


def with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add :data:`SALT_COLUMN`, derived from a hash of the ``spread_by`` columns."""
    return rows.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(*spread_by), F.lit(_NUM_SALTS)).cast("int")
    )


def used_salts_agg() -> Column:
    """Aggregate the salts that :func:`with_salt` assigned to a group's rows into a bitmask."""
    return F.bit_or(F.expr(f"shiftleft(1L, {SALT_COLUMN})")).alias("_salts")


def _join_on_used_salts(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Replicate each group per salt in its :func:`used_salts_agg` bitmask, then skew-join on key and salt."""
    candidate_salts = F.expr(
        f"if(bit_count(_salts) = 1, array(bit_count(_salts - 1)), sequence(0, {_NUM_SALTS - 1}))"
    )
    replicated = (
        groups.withColumn(SALT_COLUMN, F.explode(candidate_salts))
        .filter(F.getbit("_salts", SALT_COLUMN) == 1)
        .drop("_salts")
    )
    if get_parallelism(rows.sparkSession) <= _NUM_SALTS:
        return _join_on_salt(rows, replicated, keys, how)
    rows, replicated = (
        side.withColumnRenamed(SALT_COLUMN, _USED_SALT_COLUMN)
        for side in (rows, replicated)
    )
    return skew_join(
        rows,
        replicated,
        [*keys, _USED_SALT_COLUMN],
        [*spread_by, _USED_SALT_COLUMN],
        how,
    ).drop(_USED_SALT_COLUMN)


def _join_on_salt(
    rows: DataFrame, replicated: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return rows.join(disable_broadcast(replicated), [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )
