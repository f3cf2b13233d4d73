"""Find near-duplicate documents, whose word shingle sets meet a Jaccard similarity threshold.

See :mod:`matinee.llm.group_join` for how the pairs are found.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.documents import DOCUMENT_KEY, filter_by_keep_flags
from matinee.llm.group_join import GroupJoin, JaccardSettings
from matinee.operators.skew import salted_join, with_group_stats
from matinee.sources.scratch import workspace


class SimilarPairs(NamedTuple):
    """Result of the full similarity join. Documents with the same shingle set are represented by their smallest id.

    Attributes:
        pairs: ``doc_a, doc_b``, the representatives of two similar shingle sets, in ascending order.
        members: ``doc_id, representative_id`` for every document with at least one word.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id, n_shingles, component_id, component_size, kept`` and the key columns.

    ``component_id`` is the smallest ``doc_id`` in the component, and exactly one row with that id is ``kept``.
    Null, empty and whitespace-only texts have no shingles and match nothing. Rows with duplicate ids are
    separate documents, and null ids sort last. Long texts are not truncated, and shingles are compared by
    64-bit hash. Other columns are ignored, and empty input gives empty output.
    """
    with workspace(documents.sparkSession, "near-duplicates") as persist_result:
        join = GroupJoin(documents, settings)
        non_root_nodes = (
            join.components().filter("component != node").select("node", "component")
        )
        labeled = salted_join(join.rows, non_root_nodes, ["node"], ["serial"], "left")
        labeled = join.store(
            labeled.withColumn("component", F.coalesce("component", "node")),
            "components",
        )
        first_doc = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "serial")).alias(
            "first"
        )
        with_stats = with_group_stats(
            labeled,
            ["component"],
            [first_doc, F.count("*").alias("component_size")],
            ["serial"],
        )
        return persist_result(
            with_stats.coalesce(join.tasks).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.col("first.doc_id").alias("component_id"),
                "component_size",
                F.expr("serial = first.serial").alias("kept"),
                *DOCUMENT_KEY,
            )
        )


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns unchanged; duplicate rows appear once."""
    return filter_by_keep_flags(documents, find_near_duplicates(documents, settings))


def find_similar_pairs(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets, handling edge cases as :func:`find_near_duplicates` does.

    A component of n distinct near duplicates can have O(n^2) pairs, so prefer :func:`find_near_duplicates`
    when only the components are needed.
    """
    with workspace(documents.sparkSession, "similar-pairs") as persist_result:
        join = GroupJoin(documents, settings)
        members = join.rows.filter("size > 0")
        representatives, pairs = (
            members.filter("serial = node").select("node", "representative_id"),
            join.links(),
        )
        for endpoint in pairs.columns:
            pairs = salted_join(
                join.store(pairs, "links"),
                representatives.toDF(endpoint, f"{endpoint}_id"),
                [endpoint],
                pairs.columns,
            )
        pairs = pairs.select(F.sort_array(F.array("one_id", "other_id")).alias("ids"))
        return SimilarPairs(
            persist_result(pairs.selectExpr("ids[0] AS doc_a", "ids[1] AS doc_b")),
            persist_result(members.select("doc_id", "representative_id")),
        )
