"""The feature-hybrid model (Kula, 2015): a movie's embedding is the weighted sum of its feature embeddings.

Movies have no parameters of their own, so unrated movies are scored like any other.
Every rating counts as a positive example, however low, and its value is the sample weight.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import PREDICTED_RATING_SCALE, RatingScale, stable_sum
from matinee.models.base import Recommender
from matinee.models.calibration import calibrate, linear_fit_columns
from matinee.models.cold_start import BLENDED_STRATEGY
from matinee.models.hybrid_block import HybridBlock, HybridSettings
from matinee.models.latent import LatentSpace
from matinee.models.layout import BlockLayout
from matinee.models.negatives import Profiles, with_negative_sampling_rows
from matinee.models.training import TrainingSet, fit_blocks
from matinee.operators.catalog import Catalog, require_rated_movie
from matinee.operators.ratings import RatingSet
from matinee.operators.skew import lookup_join
from matinee.session import (
    run_concurrently,
    fits_broadcast,
    get_group_row_limit,
    repartition_across_cores,
)
from matinee.sources.scratch import (
    materialize_on_driver,
    materialize,
    job_cached_property,
)
from matinee.validation import DataCheckError

_RATINGS_PER_BLOCK = 100_000


class HybridModel(Recommender):
    """Ranks by raw score and calibrates that score to a rating. All catalogue movies are candidates."""

    fallback_strategy = BLENDED_STRATEGY

    def __init__(
        self,
        ratings: RatingSet,
        catalog: Catalog,
        variants: Sequence[HybridSettings] = (HybridSettings(),),
        scale: RatingScale = PREDICTED_RATING_SCALE,
        training: TrainingSet | None = None,
    ) -> None:
        self.variants = tuple(variants)
        self._ratings = ratings
        self._catalog = catalog
        self._scale = scale
        self._features = _hashed_features(catalog)
        self._fit = fit_blocks(
            training or _build_training_set(ratings, catalog, self.variants),
            self.variants,
        )

    @staticmethod
    def groundwork(
        ratings: RatingSet, catalog: Catalog, variants: Sequence[HybridSettings]
    ) -> dict[str, TrainingSet]:
        return {"training": _build_training_set(ratings, catalog, variants).stored()}

    @job_cached_property
    def _space(self) -> LatentSpace:
        return LatentSpace(
            users=self._fit.users,
            movies=materialize(self._movie_vectors(), "movie-vectors"),
            seen=self._ratings.rows,
            seen_count=self._ratings.size,
            movie_count=self._catalog.size,
            widths=[variant.width for variant in self.variants],
            text_ties=True,
        )

    @job_cached_property
    def calibration(self) -> DataFrame:
        """``variant, slope, intercept`` of a linear fit of rating on score over all examples, from per-user sums."""
        mean_x, mean_y, mean_xx, mean_xy = (
            stable_sum(F.col(name)) / F.sum("support")
            for name in HybridBlock.summary_columns
        )
        fit_cols = linear_fit_columns(
            mean_x, mean_y, mean_xx - mean_x * mean_x, mean_xy - mean_x * mean_y
        )
        return materialize_on_driver(self._fit.users.groupBy("variant").agg(*fit_cols))

    def parameters(self) -> DataFrame:
        """Return ``variant, kind, name, support, bias, factors`` for every 'user' and 'feature'."""
        users = self._fit.users.selectExpr(
            "variant",
            "'user' AS kind",
            "string(user_id) AS name",
            "support",
            "bias",
            "factors",
        )
        features = (
            self._features.groupBy("key", "feature")
            .count()
            .join(self._fit.shared, "key")
        )
        combined = users.union(
            features.selectExpr(
                "variant", "'feature'", "feature", "count", "bias", "factors"
            )
        )
        return combined.withColumn("factors", F.col("factors").cast("array<double>"))

    def known_users(self) -> DataFrame:
        return self._fit.users.filter("variant = 0").select("user_id")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict scores and ratings for pairs of a known user and a catalogue movie; other pairs are dropped."""
        space, calibration = run_concurrently(
            pairs.sparkSession, lambda: self._space, lambda: self.calibration
        )
        scored = space.score(pairs).filter("known_user AND known_movie")
        calibrated = calibrate(
            scored.withColumnRenamed("score", "predicted_score"),
            calibration,
            ["variant"],
            self._scale,
        )
        return calibrated.select(
            "variant", *pairs.columns, "predicted_score", "predicted_rating"
        )

    def recommend(self, users: DataFrame) -> DataFrame:
        """Return the top unseen movies by raw score, breaking ties lexicographically by movie id."""
        return self._space.recommend(users)

    def _movie_vectors(self) -> DataFrame:
        """Sum each movie's weighted feature vectors, in key order so that identical features give identical sums."""
        terms = F.sort_array(
            F.collect_list(F.struct("key", "weight", "bias", "factors"))
        ).alias("terms")
        feature_vectors = repartition_across_cores(self._features, "movie_id").join(
            self._fit.shared, "key"
        )
        components = F.lit([variant.components for variant in self.variants])[
            F.col("variant")
        ]
        bias = F.aggregate(
            "terms", F.lit(0.0), lambda acc, term: acc + term.weight * term.bias
        )
        zeros = F.array_repeat(F.lit(0.0), components)
        factors = F.aggregate(
            "terms",
            zeros,
            lambda acc, term: F.zip_with(
                acc, term.factors, lambda x, y: x + term.weight * y
            ),
        )
        return (
            self.per_variant(self._catalog.ids())
            .join(
                feature_vectors.groupBy("variant", "movie_id").agg(terms),
                ["variant", "movie_id"],
                "left",
            )
            .select(
                "variant",
                "movie_id",
                F.coalesce(bias, F.lit(0.0)).alias("bias"),
                F.coalesce(factors, zeros).alias("factors"),
            )
        )


def _build_training_set(
    ratings: RatingSet, catalog: Catalog, variants: Sequence[HybridSettings]
) -> TrainingSet:
    """Build a training set of catalogue movie ratings plus the lookup data for the variants' negative sampling."""
    spark = ratings.spark
    movies = materialize(
        _with_feature_profiles(catalog.ids(), _hashed_features(catalog)), "profiles"
    )
    profiles = movies.groupBy("profile", "terms").agg(F.count("*").alias("movies"))
    profiles = profiles.select("profile", "movies", F.inline_outer("terms"))
    profile_stats = profiles.selectExpr(
        "count(*)", "count(DISTINCT key)", "max(octet_length(feature)) DIV 8"
    )
    (profile_row_count, feature_count, max_name_words), _ = run_concurrently(
        spark, profile_stats.first, lambda: require_rated_movie(ratings.movies, catalog)
    )
    if feature_count == 0:
        raise DataCheckError("the movies have no genre or year feature")

    offsets = np.unique(
        np.concatenate([variant.all_draw_offsets() for variant in variants])
    )
    can_broadcast = fits_broadcast(spark, profile_row_count, max_name_words)
    # Without a broadcast, each block fetches its own profiles, so size it to keep all samples within the row limit.
    block_size = (
        _RATINGS_PER_BLOCK
        if can_broadcast
        else math.ceil(get_group_row_limit(spark) / (len(offsets) + 1))
    )
    layout = BlockLayout.of(ratings, min(block_size, _RATINGS_PER_BLOCK))
    movies = movies.drop("terms")
    examples = layout.assign(
        lookup_join(ratings.rows, movies, "movie_id", ["user_id"], catalog.size)
    )
    rows = with_negative_sampling_rows(
        examples,
        movies,
        None if can_broadcast else profiles,
        layout,
        offsets,
        catalog.size,
    )
    profiles_bc = (
        spark.sparkContext.broadcast(tuple(Profiles.of_all(profiles.toArrow())))
        if can_broadcast
        else None
    )
    return TrainingSet(
        HybridBlock, rows, layout, ratings, feature_count, (profiles_bc, catalog.size)
    )


def _hashed_features(catalog: Catalog) -> DataFrame:
    return catalog.features.select(
        "movie_id", "feature", F.xxhash64("feature").alias("key"), "weight"
    )


def _with_feature_profiles(movies: DataFrame, features: DataFrame) -> DataFrame:
    """Return each movie with its sorted features as ``terms`` and their hash as ``profile``."""
    terms = F.collect_list(
        F.when(F.col("key").isNotNull(), F.struct("key", "feature", "weight"))
    )
    by_movie = movies.unionByName(features, allowMissingColumns=True).groupBy(
        "movie_id"
    )
    return by_movie.agg(F.sort_array(terms).alias("terms")).withColumn(
        "profile", F.xxhash64("terms")
    )
