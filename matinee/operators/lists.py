"""Build, reshape and audit recommendation lists.

A list is one row with an ordered ``movie_ids`` array and, if produced by a ranker, a matching ``scores``
array. The arrays never exceed the requested list length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.catalog import Catalog
from matinee.operators.ordering import SortOrder, top_per_group
from matinee.operators.ratings import USER_MOVIE_KEYS

DEFAULT_LIST_SIZE = 10

# Placeholders used in exports for movies missing from the catalogue.
UNKNOWN_TITLE = "(title unavailable)"
UNKNOWN_MOVIE_FORMAT = f"movieId=%d {UNKNOWN_TITLE}"


def rank_into_lists(
    candidates: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Rank ``movie_id, score, top_n`` candidates and collect the first ``top_n`` into one list per key."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        candidates.withColumn("place", rank)
        .filter("place <= top_n")
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "movie_id", "score"))).alias(
                "entries"
            )
        )
        .selectExpr(*keys, "entries.movie_id AS movie_ids", "entries.score AS scores")
    )


def lists_from_slots(
    slots: DataFrame, keys: Sequence[str], size: int = DEFAULT_LIST_SIZE
) -> DataFrame:
    """Collect each key's first ``size`` non-null ``movie_id`` values in ``slot`` order. Lists may be empty."""
    is_empty = F.col("movie_id").isNull()
    entries = F.sort_array(
        F.collect_list(F.when(~is_empty, F.struct("slot", "movie_id")))
    )
    top_slots = top_per_group(slots, keys, [is_empty, "slot"], size, "place")
    return top_slots.groupBy(*keys).agg(entries["movie_id"].alias("movie_ids"))


def explode_lists(lists: DataFrame, *columns: str) -> DataFrame:
    """Explode lists to one row per movie: the given columns, a 1-based ``list_rank``, ``movie_id`` and ``score``."""
    entries = lists.select(
        *columns,
        F.posexplode(F.arrays_zip("movie_ids", "scores")).alias("index", "entry"),
    )
    return entries.selectExpr(
        *columns,
        "index + 1 AS list_rank",
        "entry.movie_ids AS movie_id",
        "entry.scores AS score",
    )


def recommendation_column_names(size: int = DEFAULT_LIST_SIZE) -> list[str]:
    """Return the column names ``recommendation1`` to ``recommendation<size>``."""
    return [f"recommendation{rank}" for rank in range(1, size + 1)]


def to_recommendation_columns(
    array_col: str, size: int = DEFAULT_LIST_SIZE
) -> list[Column]:
    """Split an array column into the recommendation columns, padding with nulls."""
    return [
        F.get(array_col, index).alias(name)
        for index, name in enumerate(recommendation_column_names(size))
    ]


def lookup_list_titles(
    lists: DataFrame,
    keys: Sequence[str],
    catalog: Catalog,
    fallback_format: str = UNKNOWN_MOVIE_FORMAT,
) -> DataFrame:
    """Return each list's keys and ``titles`` array, using ``fallback_format`` for ids without a title."""
    entries = lists.select(
        *keys, F.posexplode_outer("movie_ids").alias("index", "movie_id")
    )
    title = F.coalesce("title", F.format_string(fallback_format, "movie_id")).alias(
        "title"
    )
    indexed_titles = F.collect_list(
        F.when(F.col("index").isNotNull(), F.struct("index", title))
    )
    return (
        catalog.attach(entries, catalog.titles(), keys)
        .groupBy(*keys)
        .agg(F.sort_array(indexed_titles)["title"].alias("titles"))
    )


def audit_lists(
    lists: DataFrame, keys: Sequence[str], ratings: DataFrame, catalog: Catalog
) -> DataFrame:
    """Report each list's length and its counts of duplicate, already rated and unknown movies.

    ``passed`` is true if the list contains no movie that its user has rated. ``keys`` must include ``user_id``.
    """
    entries = lists.select(
        *keys,
        F.size("movie_ids").alias("list_length"),
        F.explode_outer(F.array_distinct("movie_ids")).alias("movie_id"),
    )
    return (
        catalog.attach(entries, catalog.ids().withColumn("listed", F.lit(True)), keys)
        .join(
            ratings.select(*USER_MOVIE_KEYS, F.lit(True).alias("seen")),
            USER_MOVIE_KEYS,
            "left",
        )
        .groupBy(*keys, "list_length")
        .agg(
            F.expr("int(list_length - count(movie_id)) AS repeat_count"),
            F.expr("int(count(seen)) AS seen_count"),
            F.expr("int(count(movie_id) - count(listed)) AS unknown_count"),
            F.expr("count(seen) = 0 AS passed"),
        )
    )
