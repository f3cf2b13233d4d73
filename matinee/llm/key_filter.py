"""A split-block Bloom filter built from DataFrame functions, used to avoid shuffling unaffected texts."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.session import max_broadcast_rows

# Each key sets one bit in every word of its block. At this load the false positive rate is about 1 in 300.
_WORD_COLUMNS = [f"_filter_word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 40
_BLOCK_COLUMN = "_filter_block"


class KeyFilter:
    """A Bloom filter on the ``key`` column of a materialized DataFrame, for probing that column in other DataFrames.

    The filter grows with the number of distinct keys, up to the broadcast limit. Beyond that, the false positive
    rate rises. There are no false negatives, so an exact check on the matches gives exact results at any scale.
    """

    def __init__(self, keys_df: DataFrame, key: str) -> None:
        required_blocks = math.ceil(
            keys_df.agg(F.approx_count_distinct(key)).first()[0] / _KEYS_PER_BLOCK
        )
        self.blocks = max(
            min(
                required_blocks,
                max_broadcast_rows(keys_df.sparkSession, 1 + len(_WORD_COLUMNS)),
            ),
            1,
        )
        self._key = key
        word_aggs = (
            F.bit_or(mask).alias(word)
            for word, mask in zip(_WORD_COLUMNS, self._bits())
        )
        self._table = F.broadcast(
            keys_df.groupBy(self._block().alias(_BLOCK_COLUMN)).agg(*word_aggs)
        )

    def hits(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, "left_semi")

    def misses(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, "left_anti")

    def flag(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` that is true where the key may be in the filter."""
        return (
            self._join(df, "left")
            .withColumn(flag_column, F.col(_BLOCK_COLUMN).isNotNull())
            .drop(_BLOCK_COLUMN, *_WORD_COLUMNS)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_WORD_COLUMNS, self._bits())
        )
        return df.join(
            self._table,
            reduce(and_, bit_checks, self._block() == F.col(_BLOCK_COLUMN)),
            how,
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(F.xxhash64(self._key)), F.lit(self.blocks))

    def _bits(self) -> list[Column]:
        bit_positions = (
            f"int(shiftright(xxhash64({self._key}), {6 * index}) & 63)"
            for index in range(len(_WORD_COLUMNS))
        )
        return [F.expr(f"shiftleft(1L, {position})") for position in bit_positions]
