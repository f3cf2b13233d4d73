"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import values
from matinee.operators.skew import with_group_stats
from matinee.sources.scratch import materialize

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame, tasks: int) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two long columns. Root nodes get no output row of their own. Large-star and small-star
    steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) alternate until every component
    is a star, which takes a logarithmic number of iterations. Between iterations, up to ``tasks`` tasks each
    contract the edges in their partition, which eliminates most iterations.
    """
    stars = materialize(
        _contract_local_components(
            _orient_edges(edges, *map(F.col, edges.columns)), tasks
        ),
        "edges",
    )
    while not _is_star_forest(stars):
        stars = materialize(
            _contract_local_components(_small_star(_large_star(stars)), tasks), "edges"
        )
    return stars


def _orient_edges(rows: DataFrame, src: Column, dst: Column) -> DataFrame:
    return rows.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    ).filter("node > root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    neighbours = with_group_stats(
        symmetric_edges,
        ["centre"],
        [F.min("neighbour").alias("smallest")],
        ["neighbour"],
    )
    return _orient_edges(
        neighbours.filter("neighbour > centre"),
        F.col("neighbour"),
        F.least("centre", "smallest"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    smaller_neighbours = with_group_stats(
        edges, ["node"], [F.min("root").alias("smallest")], ["root"]
    )
    return _orient_edges(
        smaller_neighbours, F.expr("if(root = smallest, node, root)"), F.col("smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node", F.lit(1).alias("as_leaf")).union(
        edges.select("root", F.lit(0))
    )
    is_inner = F.expr("max(as_leaf) = 1 AND count(*) > 1").alias("is_inner")
    return endpoints.groupBy("node").agg(is_inner).filter("is_inner").isEmpty()


def _contract_local_components(edges: DataFrame, tasks: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
            table = pa.Table.from_batches(chunk)
            nodes, endpoints = np.unique(
                [values(table, "node"), values(table, "root")], return_inverse=True
            )
            root = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root[root] != root).any():
                    root = root[root]
                endpoints = root[endpoints]
            is_leaf = nodes[root] != nodes
            yield pa.record_batch(
                {"node": nodes[is_leaf], "root": nodes[root[is_leaf]]}
            )

    return (
        edges.distinct()
        .coalesce(tasks)
        .mapInArrow(contract_partition, "node long, root long")
    )
