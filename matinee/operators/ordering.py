"""Ranking and row numbering that avoid sorting an entire table or skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numeric import array_literal
from matinee.session import get_parallelism
from matinee.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For small limits, Spark applies the window group limit to each partition before the shuffle.
    For larger limits, each group is salted and the limit is applied per salt bucket first.
    """
    spark = df.sparkSession

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(get_parallelism(spark)))
        )
    return rank_and_limit(df, *keys)


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers following ``order_by``, which must have no ties.

    Each range partition is numbered by its own task; only the partition sizes are collected to the driver.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "numbered")
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    partition_offset = array_literal(list(offsets), "bigint")[partition_id]
    return sorted_df.withColumn(
        output_col, partition_offset + F.col(output_col) % 2**_ROW_BITS
    )
