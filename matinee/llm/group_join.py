"""Exact Jaccard similarity join on shingle sets, using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Similar sets share a token in their prefixes, roughly the rarest fifth of their shingles. Identical sets are
deduplicated into one *node*, and nodes with the same size and prefix form one *group*. Pairs of groups that
share a prefix token are pruned by size and position before being expanded into node pairs and verified.

A token shared by thousands of near-duplicates must not generate all of their pairs, so each token first
compares a single *pivot* with its other nodes. A token is resolved once all its nodes are in one component.
Otherwise, each pass samples more pivots from the nodes outside its largest component, until all of them are
pivots. A pair is skipped only if it cannot match or is already connected, so the components are the same as
those of the full join.

Texts generated from the same template share tokens without matching. From the second pass on, bitmap filters
therefore prune pairs inside the join, first by group and then by node. No pair is verified twice.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.arrays import to_list_column, matrix_to_column
from matinee.functions.numeric import deterministic_uniform
from matinee.llm.components import connected_components
from matinee.llm.documents import DOCUMENT_KEY, key_columns, select_texts
from matinee.llm.shingles import (
    BITMAP_WORDS,
    ShingleOrder,
    hamming_distance,
    intersection_sizes,
    compute_parity_bitmaps,
    compute_shingle_sets,
)
from matinee.llm.tasks import (
    as_bytes,
    map_rows,
    split_batches_by_bytes,
    infer_task_count,
)
from matinee.operators.skew import (
    with_salt,
    salted_join,
    used_salts_agg,
    with_group_stats,
)
from matinee.session import (
    broadcast_if_small,
    get_group_row_limit,
    get_parallelism,
    repartition_across_cores,
)
from matinee.sources.scratch import materialize
from matinee.validation import require_positive, require_fraction

# Factor by which the number of pivots per unresolved token grows on each pass.
_PIVOT_GROWTH = 32

# Approximate maximum number of shingles a task holds in memory while verifying pairs.
_SHINGLES_PER_TILE = 4_000_000
_TILES_PER_TASK = 4

_GROUP_COLUMNS = ["group", "size", "n_nodes", "group_salts"]
_POSTING_COLUMNS = ["token", *_GROUP_COLUMNS, "rest", "reach"]
_EDGE_COLUMNS = ["low_node", "high_node"]


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Documents match if their ``width``-word shingle sets have Jaccard similarity >= ``percent``%.

    Tokens in roughly ``hot_from`` or more documents are treated as hot keys and never shuffled to a single
    task. This does not affect the result.
    """

    width: int = 5
    percent: int = 80
    hot_from: int = 500

    def __post_init__(self) -> None:
        require_positive(width=self.width, percent=self.percent, hot_from=self.hot_from)
        require_fraction(similarity=self.percent / 100)

    def prefix_length(self, size: int) -> int:
        """Return one more than the maximum number of a set's shingles that a matching set can be missing."""
        return min(size * (100 - self.percent) // 100 + 1, size)

    def links(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing ``overlap`` shingles match. Accepts numbers or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def _compute_prefixes(corpus: DataFrame, settings: JaccardSettings) -> DataFrame:
    order = ShingleOrder(corpus, settings.width)

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = compute_shingle_sets(as_bytes(batch["text"]), settings.width)
            sizes = list(map(len, sets))
            prefixes, n_cold = zip(
                *(
                    order.prefix(s, settings.prefix_length(len(s)), settings.hot_from)
                    for s in sets
                )
            )
            features = {
                "size": sizes,
                "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "prefix_hash": [
                    xxhash.xxh3_128_digest(np.append(*prefix_and_size))
                    for prefix_and_size in zip(prefixes, sizes)
                ],
                "prefix": to_list_column(
                    np.concatenate(prefixes), np.array(list(map(len, prefixes)))
                ),
                "n_cold": list(n_cold),
                "bitmap": matrix_to_column(compute_parity_bitmaps(sets)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ["doc_id", *DOCUMENT_KEY]} | features
            )

    return corpus.mapInArrow(
        compute_features,
        "doc_id long, key_id long, key_hash long, size long, set_hash binary, prefix_hash binary, "
        "prefix array<long>, n_cold long, bitmap array<long>",
    )


def _build_shared_postings(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build an inverted index with one row per group and prefix ``token`` shared by multiple nodes.

    Each posting has two overlap bounds. ``rest`` is the number of shingles from the token onward, and ``reach``
    is the set size minus its unshared prefix tokens. Tokens that occur in exactly the same groups generate the
    same pairs and are merged.
    """
    groups = nodes.filter("node = group").select(_GROUP_COLUMNS)
    postings = (
        sets.select(F.col("serial").alias("group"), "prefix", "n_cold")
        .join(groups, "group")
        .withColumn("suffix", F.col("size") - F.size("prefix"))
        .select(
            *_GROUP_COLUMNS,
            "suffix",
            "n_cold",
            F.posexplode("prefix").alias("position", "token"),
        )
        # Hot tokens are assumed to be shared, so their postings do not need to be in the same partition.
        .withColumn(
            "apart", F.when(F.col("position") >= F.col("n_cold"), F.col("group"))
        )
        .select(
            "token",
            "apart",
            *_GROUP_COLUMNS,
            "suffix",
            F.expr("size - position").alias("rest"),
        )
    )
    is_hot = F.col("apart").isNotNull()
    group_hash = F.xxhash64("group")
    return (
        postings.repartition("token", "apart")
        .withColumn(
            "holders", F.bit_xor(group_hash).over(Window.partitionBy("token", "apart"))
        )
        .filter(is_hot | (F.col("holders") != group_hash) | (F.col("n_nodes") > 1))
        .repartition("group")
        .groupBy(
            *_GROUP_COLUMNS,
            "suffix",
            F.expr("if(apart IS NULL, holders, token)").alias("token"),
        )
        .agg(F.max("rest").alias("rest"), F.count("*").alias("merged"))
        .withColumn(
            "reach", F.col("suffix") + F.sum("merged").over(Window.partitionBy("group"))
        )
        .select(_POSTING_COLUMNS)
    )


class GroupJoin:
    """Similarity self-join that indexes a corpus, then filters, expands and verifies candidate group pairs.

    Attributes:
        rows: One row per document, with its ``serial`` number, shingle set ``size`` and ``node``.
        nodes: One row per node, with its group, the key of one of its documents and a singleton ``component``.
    """

    def __init__(self, documents: DataFrame, settings: JaccardSettings) -> None:
        self.corpus = select_texts(documents, *key_columns()).withColumn(
            "text", F.col("text").cast("binary")
        )
        self.settings = settings
        sets = _compute_prefixes(self.corpus, settings).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        sets = materialize(sets, "sets")
        self.tasks = infer_task_count(sets)
        self._bitmaps = sets.select(F.col("serial").alias("node"), "bitmap")

        set_aggs = [
            F.min("serial").alias("node"),
            F.min("doc_id").alias("representative_id"),
        ]
        rows = with_group_stats(
            sets.drop("prefix", "bitmap"), ["set_hash"], set_aggs, ["serial"]
        )
        self.rows = self.store(
            rows.withColumn("node", F.expr("if(size = 0, serial, node)")), "nodes"
        )

        group_aggs = [
            F.min("node").alias("group"),
            F.count("*").alias("n_nodes"),
            used_salts_agg().alias("group_salts"),
        ]
        nodes = with_group_stats(
            self.rows.filter("serial = node AND size > 0"),
            ["prefix_hash"],
            group_aggs,
            ["node"],
        )
        self.nodes = self.store(
            nodes.select(
                "node", *_GROUP_COLUMNS, *DOCUMENT_KEY, F.col("node").alias("component")
            ),
            "groups",
        )
        self._postings = self.store(
            _build_shared_postings(sets, self.nodes), "postings"
        )

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize a narrow DataFrame, writing at most as many files as the corpus has partitions."""
        return materialize(rows.coalesce(self.tasks), label)

    def links(self) -> DataFrame:
        """Return all matching node pairs as ``one`` and ``other``, using every node as a pivot."""
        postings, members = self._with_bitmaps(self._postings, self.nodes)
        unresolved = self.store(self._unsettled(postings), "unsettled")
        pairs = self._new_pairs(
            unresolved, _expand_groups(unresolved, members), members, []
        )
        return self._verified(pairs, self.nodes, *_extent(pairs))

    def components(self) -> DataFrame:
        """Return the nodes with their final connected components."""
        postings = self._postings.withColumns(
            {"main": F.col("group"), "n_main": F.lit(1)}
        )
        nodes = self.nodes
        members = self.nodes.select("group", "node", "component")
        n_pivots = 1
        seen_pairs = []
        while not (
            unresolved := self.store(self._unsettled(postings), "unsettled")
        ).isEmpty():
            if n_pivots == 1:
                pivots = unresolved.filter("group = head").selectExpr(
                    "*", "group AS node", "group AS component"
                )
                is_exhausted = F.col("total") <= 2
            else:
                pivots = _sample_pivots(unresolved, members, n_pivots)
                is_exhausted = F.col("outsiders") <= n_pivots
            seen_pairs.append(self._new_pairs(unresolved, pivots, members, seen_pairs))
            nodes = self._merge_linked(nodes, seen_pairs[-1])
            if (
                remaining := unresolved.filter(~is_exhausted).select(_POSTING_COLUMNS)
            ).isEmpty():
                break
            postings, members = self._with_bitmaps(remaining, nodes)
            n_pivots *= _PIVOT_GROWTH
        return nodes

    def _with_bitmaps(
        self, postings: DataFrame, nodes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the postings joined with :func:`_summarize_groups`, and those groups' nodes with their ``bitmap``."""
        groups = postings.select("group", "group_salts").distinct()
        members = _expand_groups(
            groups, nodes.select("group", "node", "component")
        ).drop("group_salts")
        members = self.store(members.join(self._bitmaps, "node"), "members")
        return (
            self.store(postings.join(_summarize_groups(members), "group"), "postings"),
            members,
        )

    def _unsettled(self, postings: DataFrame) -> DataFrame:
        """Return the postings that can still match, for tokens whose nodes span multiple components.

        Each posting includes its token's node count (``total``), largest component (``major``), number of nodes
        outside that component (``outsiders``) and ``head``: the group with the fewest shingles rarer than the
        token, which is the most likely to match the others.
        """
        position_rank = F.col("size") - F.col("rest") + _hash_fraction("group")
        token_stats = (
            with_salt(postings, ["group"])
            .groupBy("token", "main")
            .agg(
                used_salts_agg().alias("token_salts"),
                F.sum("n_main").alias("inside"),
                F.sum("n_nodes").alias("total"),
                F.min("size").alias("smallest"),
                F.min(position_rank).alias("earliest"),
                F.min_by("group", position_rank).alias("head"),
            )
            .groupBy("token")
            .agg(
                F.bit_or("token_salts").alias("token_salts"),
                F.max_by("main", F.col("inside") + _hash_fraction("main")).alias(
                    "major"
                ),
                F.sum("total").alias("total"),
                (F.sum("total") - F.max("inside")).alias("outsiders"),
                F.min("smallest").alias("smallest"),
                F.min_by("head", "earliest").alias("head"),
            )
            .filter("outsiders > 0")
        )
        can_match = self.settings.links(F.col("rest"), F.col("size"), F.col("smallest"))
        return _join_on_token(postings, token_stats).filter(can_match)

    def _new_pairs(
        self,
        unresolved: DataFrame,
        pivots: DataFrame,
        members: DataFrame,
        seen_pairs: list[DataFrame],
    ) -> DataFrame:
        """Filter and expand groups that share a token with a pivot, and materialize pairs not in ``seen_pairs``."""
        bitmap_cols = ["bitmap"] if "bitmap" in members.columns else []
        pivot_cols = ("node", "component", "size", "rest", "reach", *bitmap_cols)
        probes = pivots.select(
            "token",
            "token_salts",
            *(F.col(name).alias(f"pivot_{name}") for name in pivot_cols),
        )

        def passes_bitmap_filter(distance: Column) -> Column:
            total_size = F.col("shingles")
            return (
                self.settings.links(F.floor((total_size - distance) / 2), total_size, 0)
                if bitmap_cols
                else F.lit(True)
            )

        # The overlap cannot exceed the shingles remaining in either set from the first common token onward. Also,
        # for the set whose prefix ends first, a prefix token can only be shared if it is in the other prefix too.
        max_overlap = F.least("rest", "pivot_rest", F.greatest("reach", "pivot_reach"))
        group_pairs = (
            _join_on_token(unresolved.drop("token_salts"), probes)
            .withColumn("shingles", F.col("size") + F.col("pivot_size"))
            .filter(
                self.settings.links(max_overlap, F.col("size"), F.col("pivot_size"))
            )
            .filter("main != pivot_component OR n_main < n_nodes")
            .filter(
                passes_bitmap_filter(
                    hamming_distance("bits_of_any", "pivot_bitmap")
                    - F.col("varying_bits")
                )
            )
            .select(
                "group",
                "group_salts",
                "shingles",
                *(f"pivot_{name}" for name in ("node", "component", *bitmap_cols)),
            )
            .distinct()
        )
        pairs = (
            _expand_groups(group_pairs, members)
            .filter("component != pivot_component")
            .filter(passes_bitmap_filter(hamming_distance("bitmap", "pivot_bitmap")))
            .select("node", "pivot_node", "component", "pivot_component", "shingles")
            .withColumns(
                dict(
                    zip(
                        _EDGE_COLUMNS,
                        (
                            F.least("node", "pivot_node"),
                            F.greatest("node", "pivot_node"),
                        ),
                    )
                )
            )
            .dropDuplicates(_EDGE_COLUMNS)
        )
        if seen_pairs:
            pairs = pairs.join(
                reduce(DataFrame.unionByName, seen_pairs), _EDGE_COLUMNS, "left_anti"
            )
        return self.store(pairs, "pairs")

    def _merge_linked(self, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
        n_pairs, n_shingles = _extent(pairs)
        if not n_pairs:
            return nodes
        edges = self._verified(pairs, nodes, n_pairs, n_shingles)
        roots = connected_components(
            edges, tasks=1 + n_pairs // get_group_row_limit(pairs.sparkSession)
        )
        merged = salted_join(
            nodes, roots.toDF("component", "root"), ["component"], ["node"], "left"
        )
        return self.store(
            merged.withColumn("component", F.coalesce("root", "component")).drop(
                "root"
            ),
            "groups",
        )

    def _verified(
        self, pairs: DataFrame, nodes: DataFrame, n_pairs: int, n_shingles: int
    ) -> DataFrame:
        """Verify candidate pairs and return the component ids of those that match.

        Pairs are hash-partitioned into tiles, and a text is sent only once to each tile that needs it.
        """
        n_tiles = max(
            n_shingles // _SHINGLES_PER_TILE,
            _TILES_PER_TASK * get_parallelism(pairs.sparkSession),
        )
        tiled_pairs = pairs.withColumn(
            "tile", F.pmod(F.xxhash64("node"), F.lit(n_tiles))
        ).drop("shingles", *_EDGE_COLUMNS)
        node_tiles = (
            tiled_pairs.select(
                "tile", F.explode(F.array("node", "pivot_node")).alias("node")
            )
            .groupBy("node")
            .agg(F.collect_set("tile").alias("tiles"))
            .join(nodes.select("node", *DOCUMENT_KEY), "node")
        )
        tiled_texts = self.corpus.join(
            broadcast_if_small(node_tiles, 2 * n_pairs, numbers_per_row=8), DOCUMENT_KEY
        ).select(F.explode("tiles").alias("tile"), "node", "text")
        combined = tiled_pairs.withColumn("text", F.lit(b"")).unionByName(
            tiled_texts, allowMissingColumns=True
        )
        texts_first = repartition_across_cores(combined, "tile").sortWithinPartitions(
            "tile", F.asc_nulls_first("pivot_node")
        )
        columns = ["tile", "pivot_node", "node", "text", "pivot_component", "component"]
        return map_rows(
            texts_first.select(columns),
            partial(_verify_tiles, self.settings),
            "one long, other long",
        )


def _extent(pairs: DataFrame) -> tuple[int, int]:
    """Return the number of pairs and the total number of shingles in their sets."""
    return pairs.selectExpr("count(*)", "coalesce(sum(shingles), 0)").first()


def _verify_tiles(
    settings: JaccardSettings, rows: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    for _, tile_rows in groupby(rows, itemgetter(0)):
        sets, edges = {}, set()
        for pivot, pivot_rows in groupby(tile_rows, itemgetter(1)):
            if pivot is None:
                for _, _, node, text, *_ in pivot_rows:
                    if node not in sets:
                        (sets[node],) = compute_shingle_sets([text], settings.width)
            else:
                _, _, nodes, _, *components = zip(*pivot_rows)
                candidate_sets = [sets[node] for node in nodes]
                sizes = np.fromiter(map(len, candidate_sets), np.int64)
                is_match = settings.links(
                    intersection_sizes(sets[pivot], candidate_sets),
                    len(sets[pivot]),
                    sizes,
                )
                edges.update(compress(zip(*components), is_match))
        yield from edges


def _join_on_token(postings: DataFrame, token_rows: DataFrame) -> DataFrame:
    return salted_join(postings, token_rows, ["token"], ["group"], salts="token_salts")


def _expand_groups(group_rows: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each group-level row to one row per ``node`` in the group, adding the columns of ``members``."""
    return salted_join(members, group_rows, ["group"], ["node"], salts="group_salts")


def _summarize_groups(members: DataFrame) -> DataFrame:
    """Compute each group's largest component (``main``), its node count (``n_main``) and a bitmap summary.

    The Hamming distance between any node's bitmap and the group's ``bits_of_any`` is at most ``varying_bits``.
    """

    def aggregate_bitmap(agg_func: str, bitmap_col: str, alias: str) -> Column:
        return F.expr(
            f"array({', '.join(f'{agg_func}({bitmap_col}[{word}])' for word in range(BITMAP_WORDS))}) AS {alias}"
        )

    return (
        members.groupBy("group", "component")
        .agg(
            F.count("*").alias("count"),
            aggregate_bitmap("bit_or", "bitmap", "ored"),
            aggregate_bitmap("bit_and", "bitmap", "anded"),
        )
        .groupBy("group")
        .agg(
            F.max_by("component", F.col("count") + _hash_fraction("component")).alias(
                "main"
            ),
            F.max("count").alias("n_main"),
            aggregate_bitmap("bit_or", "ored", "bits_of_any"),
            aggregate_bitmap("bit_and", "anded", "bits_of_all"),
        )
        .withColumn("varying_bits", hamming_distance("bits_of_any", "bits_of_all"))
        .drop("bits_of_all")
    )


def _sample_pivots(
    unresolved: DataFrame, members: DataFrame, n_pivots: int
) -> DataFrame:
    """Sample about ``n_pivots`` pivots per token.

    A node uses the same hash value for all its tokens, so those tokens tend to generate the same pairs.
    """
    eligible_postings = unresolved.filter("main != major OR n_main < n_nodes")
    return _expand_groups(eligible_postings, members).filter(
        (F.col("component") != F.col("major"))
        & (_hash_fraction("node") * F.col("outsiders") < n_pivots)
    )


def _hash_fraction(col_name: str) -> Column:
    """Hash a column to a deterministic value in [0, 1), for sampling and tie-breaking."""
    return deterministic_uniform(0, "jaccard join", col_name)
