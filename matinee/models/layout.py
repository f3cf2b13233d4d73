"""Partitioning of ratings into training blocks. The layout affects a fit's execution plan but not its result."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.ratings import RatingSet
from matinee.operators.skew import lookup_join
from matinee.sources.scratch import materialize

# Approximate maximum number of ratings per user in one block.
LONGEST_HISTORY = 50_000

# The block count is a multiple of this value so that small inputs are also trained in parallel.
_BLOCK_MULTIPLE = 8


@dataclass(frozen=True)
class BlockLayout:
    """Hash partitioning of users into ``blocks``. Oversized rating histories are salted across several blocks.

    Attributes:
        split_users: Number of users whose history is split.
        pieces: ``user_id, pieces``, giving the number of splits for each of those users.
    """

    blocks: int
    split_users: int = 0
    pieces: DataFrame | None = None

    @classmethod
    def of(cls, ratings: RatingSet, ratings_per_block: int) -> "BlockLayout":
        """Build a layout with approximately ``ratings_per_block`` ratings in each block."""
        block_count = _BLOCK_MULTIPLE * max(
            1, math.ceil(ratings.size / ratings_per_block / _BLOCK_MULTIPLE)
        )
        max_history_length = min(LONGEST_HISTORY, ratings_per_block)
        if ratings.movie_count <= max_history_length:
            return cls(block_count)
        split_counts = ratings.rows.groupBy("user_id").agg(
            F.ceil(F.count("*") / max_history_length).alias("pieces")
        )
        split_counts = materialize(split_counts.filter("pieces > 1"), "split-users")
        return cls(block_count, split_counts.count(), split_counts)

    def assign(self, ratings: DataFrame) -> DataFrame:
        """Add each rating's ``block`` and an ``is_split`` flag for users whose history is split."""
        salt, is_split = F.lit(0), F.lit(False)
        if self.split_users:
            ratings = lookup_join(
                ratings,
                self.pieces,
                "user_id",
                ["movie_id"],
                self.split_users,
                how="left",
            )
            salt = F.expr("pmod(xxhash64(movie_id), coalesce(pieces, 1))")
            is_split = F.col("pieces").isNotNull()
        block = (F.pmod(F.xxhash64("user_id"), F.lit(self.blocks)) + salt) % self.blocks
        return ratings.withColumns(
            {"block": block.cast("int"), "is_split": is_split}
        ).drop("pieces")
