"""Beyond-accuracy metrics for recommendation lists (``user_id, movie_ids``), with one list per user and grouping key."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.numeric import safe_divide
from matinee.operators.catalog import Catalog
from matinee.operators.ratings import USER_MOVIE_KEYS, RatingSet, of_users
from matinee.operators.skew import lookup_join
from matinee.session import (
    get_broadcast_limit,
    disable_broadcast,
    repartition_across_cores,
)

LIST_METRICS = (
    "novelty_at_k",
    "diversity_at_k",
    "item_coverage_at_k",
    "intra_list_similarity_at_k",
    "item_to_history_distance_at_k",
    "serendipity_at_k",
)

# Maximum number of vector elements a task gathers per chunk.
_WORKING_SET = 2**20


def compute_popularity_metrics(
    lists: DataFrame, keys: Sequence[str], ratings: RatingSet
) -> DataFrame:
    """Compute novelty (mean self-information of recommendations) and coverage (share of rated movies recommended)."""
    recommended = lists.select(*keys, F.explode_outer("movie_ids").alias("movie_id"))
    recommended = recommended.groupBy(*keys, "movie_id").agg(
        F.count("movie_id").alias("entries")
    )
    self_information = F.log2(
        max(ratings.size, 1) / F.coalesce("rating_count", F.lit(1))
    )
    catalog_movies = F.lit(ratings.movie_count).cast("bigint")
    return (
        recommended.join(ratings.movies, "movie_id", "left")
        .groupBy(*keys)
        .agg(
            F.sum("entries").alias("entry_count"),
            safe_divide(
                F.sum(F.col("entries") * self_information), F.sum("entries")
            ).alias("novelty_at_k"),
            F.count("rating_count").alias("covered_movies"),
            catalog_movies.alias("catalog_movies"),
            safe_divide(F.count("rating_count"), catalog_movies).alias(
                "item_coverage_at_k"
            ),
        )
    )


class GenreVectorSpace:
    """L2-normalized genre vectors for computing cosine similarity within lists and against user histories.

    If the dense matrix fits within the broadcast limit, it is broadcast and lists are evaluated within their
    partitions. Otherwise the sparse vectors are joined. Movies missing from the catalog are ignored in both cases.
    """

    def __init__(self, catalog: Catalog) -> None:
        self._catalog = catalog
        features = catalog.genre_features
        spark = catalog.movies.sparkSession
        self._dense = None
        if 8 * catalog.size * (
            features.select("feature").distinct().count() + 1
        ) <= get_broadcast_limit(spark):
            weights = catalog.ids().join(features, "movie_id", "left")
            weights = weights.select(
                "movie_id", F.xxhash64("feature").alias("feature"), "weight"
            ).fillna({"weight": 0})
            self._dense = spark.sparkContext.broadcast(
                _build_normalized_matrix(weights.toArrow())
            )

    def metrics(
        self, lists: DataFrame, keys: Sequence[str], ratings: DataFrame | None = None
    ) -> DataFrame:
        """Compute intra-list similarity and diversity, plus history distance and serendipity if ``ratings`` is given.

        A list's similarity is the mean cosine similarity over all pairs of positions. Its distance is the mean
        cosine distance from each of its movies to the nearest movie the user has rated. Lists with an
        undefined value are excluded from that metric's average; ``similarity_lists`` and ``distance_lists``
        count the lists included.
        """
        if ratings is None:
            ratings = lists.selectExpr("user_id", "bigint(NULL) AS movie_id").limit(0)
        history = self._catalog.restrict(ratings.select(USER_MOVIE_KEYS))
        compute_per_list = self._by_joins if self._dense is None else self._in_place
        similarity, distance = (
            F.greatest(
                F.least(F.coalesce(F.avg(name), F.lit(0.0)), F.lit(1.0)), F.lit(0.0)
            )
            for name in ("similarity", "distance")
        )
        return (
            compute_per_list(lists.select(*keys, "user_id", "movie_ids"), keys, history)
            .groupBy(*keys)
            .agg(
                F.count("similarity").alias("similarity_lists"),
                similarity.alias("intra_list_similarity_at_k"),
                (1 - similarity).alias("diversity_at_k"),
                F.count("distance").alias("distance_lists"),
                distance.alias("item_to_history_distance_at_k"),
                distance.alias("serendipity_at_k"),
            )
        )

    def _in_place(
        self, lists: DataFrame, keys: Sequence[str], history: DataFrame
    ) -> DataFrame:
        """Compute per-list similarity and distance using the broadcast matrix.

        A history contains each catalog movie at most once, so the broadcast size check also bounds its array.
        """
        history = repartition_across_cores(of_users(history, lists), "user_id")
        seen = history.groupBy("user_id").agg(F.collect_list("movie_id").alias("seen"))
        df = repartition_across_cores(lists, "user_id").join(
            disable_broadcast(seen), "user_id", "left"
        )
        df = df.selectExpr(*keys, "movie_ids", "coalesce(seen, array()) AS seen")
        broadcast_matrix = self._dense

        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                result = batch.select(keys)
                for name, values in zip(
                    ("similarity", "distance"),
                    _compute_list_metrics(batch, *broadcast_matrix.value),
                ):
                    result = result.append_column(
                        name, pa.array(values, mask=np.isnan(values))
                    )
                yield result

        return df.mapInArrow(
            process_batches,
            df.select(*keys)
            .schema.add("similarity", "double")
            .add("distance", "double"),
        )

    def _by_joins(
        self, lists: DataFrame, keys: Sequence[str], history: DataFrame
    ) -> DataFrame:
        list_keys = [*keys, "user_id"]
        weight = F.col("weight")
        norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("movie_id")))
        unit_vectors = self._catalog.genre_features.select(
            "movie_id", "feature", (weight / norm).alias("weight")
        )
        entries = self._catalog.restrict(
            lists.select(*list_keys, F.explode("movie_ids").alias("movie_id"))
        )
        join_vectors = partial(
            lookup_join,
            lookup=unit_vectors,
            keys="movie_id",
            spread_by=["user_id"],
            size=unit_vectors.count(),
        )

        # For each feature, the sum of weight products over all ordered pairs equals (sum)**2 - sum of squares.
        cosine_sums = (
            join_vectors(entries)
            .groupBy(*list_keys, "feature")
            .agg(
                (F.sum(weight) * F.sum(weight) - F.sum(weight * weight)).alias(
                    "products"
                )
            )
            .groupBy(list_keys)
            .agg(F.sum("products").alias("cosines"))
        )
        history_vectors = join_vectors(history).selectExpr(
            "user_id", "feature", "movie_id AS rated", "weight AS other"
        )
        max_similarities = (
            join_vectors(entries.select(USER_MOVIE_KEYS).distinct())
            .join(history_vectors, ["user_id", "feature"])
            .groupBy(*USER_MOVIE_KEYS, "rated")
            .agg(F.sum(weight * F.col("other")).alias("cosine"))
            .groupBy(USER_MOVIE_KEYS)
            .agg(F.max("cosine").alias("nearest"))
        )
        list_stats = entries.join(max_similarities, USER_MOVIE_KEYS, "left").groupBy(
            list_keys
        )
        list_stats = list_stats.agg(
            F.count("*").alias("size"),
            F.expr("avg(1 - coalesce(nearest, 0)) AS distance"),
        )
        users_with_history = history.select(
            "user_id", F.lit(True).alias("has_history")
        ).distinct()
        return (
            lists.join(list_stats, list_keys, "left")
            .join(cosine_sums, list_keys, "left")
            .join(users_with_history, "user_id", "left")
            .selectExpr(
                *keys,
                "try_divide(coalesce(cosines, 0), size * (size - 1)) AS similarity",
                "if(has_history, distance, NULL) AS distance",
            )
        )


def _build_normalized_matrix(weights: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted movie ids and their L2-normalized vectors; movies without features get a zero vector."""
    movie_ids, movie_indices = np.unique(weights["movie_id"], return_inverse=True)
    feature_ids, feature_indices = np.unique(weights["feature"], return_inverse=True)
    vectors = np.zeros((len(movie_ids), len(feature_ids)))
    vectors[movie_indices, feature_indices] = arrays.values(weights, "weight")
    return movie_ids, vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _compute_list_metrics(
    batch: pa.RecordBatch, movie_ids: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return each list's similarity and distance (NaN if undefined), vectorizing over lists of the same shape."""
    results = np.full((2, batch.num_rows), np.nan)
    (list_indices, list_offsets), (history_indices, history_offsets) = (
        arrays.lookup_id_indices(batch, name, movie_ids)
        for name in ("movie_ids", "seen")
    )
    list_sizes = np.diff(list_offsets)
    history_sizes = np.diff(history_offsets)
    shape_keys = list_sizes * (history_sizes.max() + 1) + history_sizes
    order = np.argsort(shape_keys)
    for group in np.split(order, np.flatnonzero(np.diff(shape_keys[order])) + 1):
        list_size = list_sizes[group[0]]
        history_size = history_sizes[group[0]]
        if list_size == 0:
            continue
        for chunk in np.array_split(
            group,
            1
            + len(group)
            * (list_size + history_size)
            * vectors.shape[1]
            // _WORKING_SET,
        ):
            list_vectors = vectors[
                list_indices[list_offsets[chunk, None] + np.arange(list_size)]
            ]
            if list_size > 1:
                vector_sums = np.einsum("lmf->lf", list_vectors)
                cosine_sums = np.einsum(
                    "lf,lf->l", vector_sums, vector_sums
                ) - np.einsum("lmf,lmf->l", list_vectors, list_vectors)
                results[0, chunk] = cosine_sums / (list_size * (list_size - 1))
            if history_size > 0:
                history_vectors = vectors[
                    history_indices[
                        history_offsets[chunk, None] + np.arange(history_size)
                    ]
                ]
                results[1, chunk] = 1 - (
                    history_vectors @ list_vectors.transpose(0, 2, 1)
                ).max(axis=1).mean(axis=1)
    return results
