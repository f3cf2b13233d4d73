"""Shard pruning for large item-neighbour models, using a threshold algorithm (Fagin et al., 2003).

Candidates are sharded by ascending neighbour count. An estimate is a weighted mean, so the extreme values that
make up a top-N list come mostly from movies with few neighbours, in the first shards. Shards are scored in
waves. After each wave the last score in a user's list becomes the threshold (the ``bar`` column). A shard is
skipped for that user if no estimate in it can pass the threshold, based on the highest and lowest similarity
in each neighbour list.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numeric import (
    COMPARISON_SCALE,
    array_literal,
    score_sort_key,
    deterministic_uniform,
)
from matinee.operators.similarity import MOVIE_PAIR_KEYS
from matinee.operators.skew import lookup_join
from matinee.session import broadcast_if_small
from matinee.sources.scratch import materialize


@dataclass(frozen=True)
class ShardMap:
    """Candidate shard assignments and the per-shard similarity bounds used for pruning.

    Attributes:
        homes: The ``movie_id, shard`` assignment of every candidate.
        pairs: The similarity pairs, replicated to each distinct ``shard`` of their two movies.
        reach: Statistics per ``movie_id`` and ``shard`` containing a neighbour of it: the ``highest`` and
            ``lowest`` similarity to the shard's candidates, and the smallest neighbour id, ``first_id``.
        reach_rows: The row count of ``reach``.
        first_ids: The smallest candidate id in each non-empty shard.
    """

    homes: DataFrame
    pairs: DataFrame
    reach: DataFrame
    reach_rows: int
    first_ids: dict[int, int]

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        measures: Sequence[str],
        shard_count: int,
        movie_count: int,
    ) -> "ShardMap":
        """Partition ``pairs``, which must include self-pairs, into ``shard_count`` shards of similar size."""
        assignments = materialize(_assign_shards(pairs, shard_count), "movie-homes")
        for side in MOVIE_PAIR_KEYS:
            pairs = lookup_join(
                pairs,
                assignments.toDF(side, f"{side}_shard"),
                side,
                MOVIE_PAIR_KEYS,
                movie_count,
            )
        pairs = materialize(pairs, "sharded-pairs")
        shard_stats = assignments.groupBy("shard").agg(
            F.min("movie_id").alias("first"), F.count("*").alias("candidates")
        )

        forward_edge, reverse_edge = (
            F.expr(
                f"struct({source} AS movie_id, {target} AS candidate, {target}_shard AS shard)"
            )
            for source, target in (MOVIE_PAIR_KEYS, MOVIE_PAIR_KEYS[::-1])
        )
        similarities = F.array(*measures)
        neighbor_stats = pairs.select(
            *measures, F.inline(F.array_distinct(F.array(forward_edge, reverse_edge)))
        ).groupBy("movie_id", "shard")
        neighbor_stats = neighbor_stats.agg(
            F.max(F.array_max(similarities)).alias("highest"),
            F.greatest(F.min(F.array_min(similarities)), F.lit(0.0)).alias("lowest"),
            F.min("candidate").alias("first_id"),
            F.count("*").alias("neighbors"),
        )
        bounds = neighbor_stats.join(
            broadcast_if_small(shard_stats, shard_count, 3), "shard"
        ).selectExpr(
            "movie_id",
            "shard",
            "highest",
            "if(neighbors = candidates, lowest, 0) AS lowest",
            "first_id",
        )
        bounds = materialize(bounds, "movie-reach")
        shard_columns = [f"{side}_shard" for side in MOVIE_PAIR_KEYS]
        replicated_pairs = pairs.withColumn(
            "shard", F.explode(F.array_distinct(F.array(shard_columns)))
        ).drop(*shard_columns)
        return cls(
            assignments,
            replicated_pairs,
            bounds,
            bounds.count(),
            dict(shard_stats.select("shard", "first").collect()),
        )

    def reached(
        self, ratings: DataFrame, shard_range: Sequence[int] | None = None
    ) -> DataFrame:
        """Join ratings to their movie's :attr:`reach` statistics, optionally limited to a range of shards."""
        bounds = (
            self.reach
            if shard_range is None
            else self.reach.filter(
                F.col("shard").between(shard_range[0], shard_range[-1])
            )
        )
        return lookup_join(ratings, bounds, "movie_id", ["user_id"], self.reach_rows, 5)

    def unreached(self, users: DataFrame, covered_shards: DataFrame) -> DataFrame:
        """Return ``user_id, top_n, shard`` for shards outside ``covered_shards`` that can contribute to a list.

        All their movies score the mean and rank by id, so only the ``top_n`` shards with the lowest movie ids qualify.
        """
        sorted_shards = array_literal(
            sorted(self.first_ids, key=self.first_ids.get), "int"
        )
        shard_limit = F.least(F.greatest("top_n", F.lit(0)), F.lit(len(self.first_ids)))
        extra_shards = F.slice(
            F.array_except(
                F.slice(sorted_shards, 1, F.size("settled") + shard_limit), "settled"
            ),
            1,
            shard_limit,
        )
        per_user = covered_shards.join(users, "user_id", "left_semi").groupBy(
            "user_id", "top_n"
        )
        per_user = per_user.agg(F.collect_list("shard").alias("settled"))
        return per_user.select(
            "user_id", "top_n", F.explode(extra_shards).alias("shard")
        )


def get_score_thresholds(recommendations: DataFrame) -> DataFrame:
    """Return ``user_id, top_n, bar, bar_id`` from the lowest-ranked last entry across each user's lists.

    ``bar`` is the score threshold and ``bar_id`` is the entry's movie id. The threshold of an incomplete list
    is negative infinity. Users who request no movies are omitted.
    """
    threshold = F.expr(
        "if(size(scores) < top_n, double('-inf'), try_element_at(scores, -1))"
    )
    last_entry = F.struct(
        threshold.alias("bar"), F.try_element_at("movie_ids", F.lit(-1)).alias("bar_id")
    )
    lowest_entry = F.max_by(
        last_entry, F.struct(-score_sort_key(threshold), last_entry["bar_id"])
    ).alias("last")
    return (
        recommendations.filter("top_n > 0")
        .groupBy("user_id", "top_n")
        .agg(lowest_entry)
        .select("user_id", "top_n", "last.*")
    )


def may_pass_threshold(score: float) -> Column:
    """Return a predicate for whether a movie with this score may pass the row's threshold (``bar``)."""
    return score_sort_key(F.lit(score)) >= score_sort_key("bar")


def shard_may_pass_threshold(variants: Sequence[Any], mean: float) -> Column:
    """Return an aggregate predicate for whether any estimate in a shard may pass the user's threshold.

    Aggregates over the rows of :meth:`ShardMap.reached` for one user and shard. Without a rating above the
    threshold, a weighted mean can at best tie. Its upper bound gives maximum weight to ratings above the
    threshold and minimum weight to the rest, which is zero if there are more ratings than the neighbourhood
    size. A movie with too few neighbours defaults to ``mean``, which cannot happen if enough of the user's
    movies are neighbours of every candidate.
    """
    neighbor_limit = min(variant.neighbors for variant in variants)
    min_neighbors = max(variant.min_neighbors for variant in variants)
    margin = F.expr(f"rating - bar + 2 / {COMPARISON_SCALE}")
    rating_key = score_sort_key("rating")
    threshold_key = score_sort_key("bar")
    positive_term = F.greatest(margin, F.lit(0.0)) * F.col("highest")
    negative_term = F.least(margin, F.lit(0.0)) * F.col("lowest")
    wins_tie = (rating_key == threshold_key) & (F.col("first_id") < F.col("bar_id"))
    estimate_may_pass = F.bool_or((rating_key > threshold_key) | wins_tie) & (
        (F.sum(positive_term + negative_term) >= 0) | (F.count("*") > neighbor_limit)
    )
    default_may_pass = may_pass_threshold(mean) & (
        F.least(F.count_if(F.col("lowest") > 0), F.lit(neighbor_limit)) < min_neighbors
    )
    return estimate_may_pass | default_may_pass


def _assign_shards(pairs: DataFrame, shard_count: int) -> DataFrame:
    """Assign movies to shards by ascending degree (neighbour count), balancing the entries per shard.

    The unpartitioned window is small: it has one row per distinct degree, about the square root of the pair count.
    """
    endpoints = pairs.select(
        F.explode(F.array_distinct(F.array(MOVIE_PAIR_KEYS))).alias("movie_id")
    )
    degrees = materialize(
        endpoints.groupBy("movie_id").agg(F.count("*").alias("degree")), "movie-degrees"
    )
    running_total = F.sum("entries").over(Window.orderBy("degree"))
    degree_totals = (
        degrees.groupBy("degree")
        .agg(F.sum("degree").alias("entries"))
        .withColumn("so_far", running_total)
    )
    degree_count, total_entries = degree_totals.agg(
        F.count("*"), F.sum("entries")
    ).first()
    position = F.col("so_far") - F.col("entries") * (
        1 - deterministic_uniform(0, "shard", "movie_id")
    )
    shard = F.least(
        F.floor(position * shard_count / total_entries), F.lit(shard_count - 1)
    ).cast("int")
    return lookup_join(
        degrees, degree_totals, "degree", ["movie_id"], degree_count, 3
    ).select("movie_id", shard.alias("shard"))
