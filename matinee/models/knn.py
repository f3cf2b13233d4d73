"""Item-based k-nearest-neighbour model that predicts a user's rating from their ratings of similar movies."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import (
    COMPARISON_SCALE,
    PREDICTED_RATING_SCALE,
    RatingScale,
    score_sort_key,
)
from matinee.models.base import Recommender
from matinee.models.cold_start import COVERAGE_STRATEGY
from matinee.models.neighbor_scoring import ESTIMATE_SCHEMA, NeighborScorer
from matinee.models.neighbor_shards import (
    ShardMap,
    may_pass_threshold,
    get_score_thresholds,
    shard_may_pass_threshold,
)
from matinee.models.neighbor_weights import shard_weights
from matinee.models.selection import LIST_SCHEMA
from matinee.models.shards import (
    MovieShards,
    merge_top_n_lists,
    shard_for_movie,
    required_shard_count,
    plan_shard_waves,
)
from matinee.operators.ratings import USER_MOVIE_KEYS, RatingSet, of_users
from matinee.operators.similarity import (
    SIMILARITY_MEASURES,
    MOVIE_PAIR_KEYS,
    item_similarity,
)
from matinee.operators.skew import lookup_join
from matinee.session import (
    get_broadcast_limit,
    run_concurrently,
    fits_broadcast,
    disable_broadcast,
)
from matinee.sources.scratch import materialize
from matinee.validation import require_at_least, require_choice

_LIST_ORDER_SQL = f"-rint(entry.score * {COMPARISON_SCALE}), entry.movie_id"


@dataclass(frozen=True)
class KnnSettings:
    """Hyperparameters of the item-based KNN model.

    Attributes:
        neighbors: Maximum number of the user's rated movies to use, most similar first.
        min_neighbors: Minimum number of neighbours with positive similarity. With fewer, predict the global mean.
        similarity: 'msd', 'cosine' or 'pearson'.
    """

    neighbors: int = 120
    min_neighbors: int = 1
    similarity: str = "msd"

    def __post_init__(self) -> None:
        require_at_least(1, neighbors=self.neighbors, min_neighbors=self.min_neighbors)
        require_choice("similarity", self.similarity, SIMILARITY_MEASURES)


def get_similarity_measures(variants: Sequence[KnnSettings]) -> list[str]:
    """Return the sorted, distinct similarity measures used by the variants."""
    return sorted({variant.similarity for variant in variants})


class KnnModel(Recommender):
    """Predict ratings as similarity-weighted means of a user's own ratings. All rated movies are candidates.

    A model that exceeds the broadcast limit is sharded (:mod:`matinee.models.neighbor_shards`). Each rating is routed
    only to shards where its movie has a neighbour. Recommendation also skips shards that cannot improve the top-N list.

    Args:
        pairs: Precomputed result of :func:`item_similarity` for these ratings. Computed if omitted.
        histories: Ratings grouped by user, as materialized by :meth:`groundwork`. A sharded model builds its own.
        near_best: Score only the nearest neighbours of a user's top-rated movies, expanding the search while it
            improves the top-N list. Scores remain exact.
    """

    fallback_strategy = COVERAGE_STRATEGY

    def __init__(
        self,
        ratings: RatingSet,
        variants: Sequence[KnnSettings] = (KnnSettings(),),
        scale: RatingScale = PREDICTED_RATING_SCALE,
        pairs: DataFrame | None = None,
        near_best: bool = False,
        histories: DataFrame | None = None,
    ) -> None:
        self.ratings = ratings
        self.variants = tuple(variants)
        self._stored_histories = histories
        self._scorer = NeighborScorer(self.variants, ratings.mean, scale, near_best)

        spark = ratings.spark
        measures = get_similarity_measures(self.variants)
        value_cols = [*measures, "co_raters"] if near_best else measures
        bytes_per_pair = 8 * (len(MOVIE_PAIR_KEYS) + len(value_cols))
        worst_case_fits = (
            required_shard_count(spark, bytes_per_pair * ratings.movie_count**2) == 1
        )
        if pairs is None:
            pairs = item_similarity(ratings, measures)
            pairs = pairs if worst_case_fits else materialize(pairs, "movie-pairs")
        pairs = pairs.filter(F.greatest(F.lit(0.0), *measures) > 0).select(
            *MOVIE_PAIR_KEYS, *value_cols
        )
        shard_count = (
            1
            if worst_case_fits
            else required_shard_count(
                spark, bytes_per_pair * (2 * pairs.count() + ratings.movie_count)
            )
        )

        # The self-similarity row also marks a movie as a candidate in its shard.
        diagonal_values = [
            F.col("rating_count") if name == "co_raters" else F.lit(1.0)
            for name in value_cols
        ]
        similarities = pairs.union(
            ratings.movies.select("movie_id", "movie_id", *diagonal_values)
        )
        self._map = (
            ShardMap.of(similarities, measures, shard_count, ratings.movie_count)
            if shard_count > 1
            else None
        )
        prepare_shard = partial(
            shard_weights,
            measures=measures,
            most_bytes=get_broadcast_limit(spark),
            with_closest=near_best,
        )
        self._shards = MovieShards(
            self._map.pairs if self._map else similarities,
            shard_count,
            prepare_shard,
            ratings.size,
        )

    @staticmethod
    def groundwork(
        ratings: RatingSet, variants: Sequence[KnnSettings]
    ) -> dict[str, DataFrame]:
        """Materialize item similarities, plus user histories if the movie count safely bounds their length."""
        tables = {"pairs": item_similarity(ratings, get_similarity_measures(variants))}
        if fits_broadcast(ratings.spark, ratings.movie_count):
            tables["histories"] = _group_histories(ratings.rows, ["user_id"])
        jobs = [partial(materialize, table, name) for name, table in tables.items()]
        return dict(zip(tables, run_concurrently(ratings.spark, *jobs)))

    def known_users(self) -> DataFrame:
        return self.ratings.rows.select("user_id").distinct()

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict a rating for each pair and report ``neighbors_used``. Unknown ids get the global mean."""
        shard_lookup = (
            self._map.homes
            if self._map
            else self.ratings.movies.select("movie_id", _single_shard_column())
        )
        sharded_pairs = lookup_join(
            pairs.select(USER_MOVIE_KEYS),
            shard_lookup,
            "movie_id",
            ["user_id"],
            self.ratings.movie_count,
        )
        targets = sharded_pairs.groupBy("user_id", "shard").agg(
            F.collect_set("movie_id").alias("targets")
        )
        requests = self._histories(pairs).join(targets, ["user_id", "shard"])
        estimates = self._shards.apply(
            requests, self._scorer.estimate_targets, ESTIMATE_SCHEMA
        )

        estimate = F.coalesce(F.get("estimates", "variant"), F.lit(self.ratings.mean))
        rating = self._scorer.scale.clip(estimate)
        return self.per_variant(
            pairs.join(disable_broadcast(estimates), USER_MOVIE_KEYS, "left")
        ).select(
            "variant",
            *pairs.columns,
            rating.alias("predicted_rating"),
            (score_sort_key(rating) / COMPARISON_SCALE).alias("predicted_score"),
            F.coalesce(F.get("counts", "variant").cast("int"), F.lit(0)).alias(
                "neighbors_used"
            ),
        )

    def recommend(self, users: DataFrame) -> DataFrame:
        """Return each user's top-N unseen movies, ranked by clipped predicted rating."""
        users = users.select("user_id", "top_n")
        if self._map:
            return self._lists_by_waves(users).drop("top_n")
        if self._stored_histories is None:
            histories = _group_histories(
                self.ratings.rows.join(users, "user_id"), users.columns
            )
        else:
            histories = self._stored_histories.join(users, "user_id")
        return self._shards.apply(
            histories, self._scorer.rank_candidates, LIST_SCHEMA
        ).drop("top_n")

    def _histories(self, users: DataFrame) -> DataFrame:
        """Return the relevant ratings per user and shard, sorted by movie and bounded by the shard's pair count."""
        if self._map:
            return _group_histories(
                self._map.reached(self.ratings.of_users(users)), ["user_id", "shard"]
            )
        if self._stored_histories is None:
            return _group_histories(
                self.ratings.of_users(users).select("*", _single_shard_column()),
                ["user_id", "shard"],
            )
        return self._stored_histories.withColumn("shard", F.lit(0))

    def _lists_by_waves(self, users: DataFrame) -> DataFrame:
        """Score the first shard for all users, then only shards that may beat a user's current top-N threshold."""
        shard_map, scale = self._map, self._scorer.scale
        (first_wave, *later_waves), clipped_mean = plan_shard_waves(
            sorted(shard_map.first_ids)
        ), min(max(self.ratings.mean, scale.low), scale.high)
        ratings = materialize(self.ratings.of_users(users), "asking-users")
        requests = of_users(users, ratings).withColumn("shard", F.lit(first_wave[0]))
        histories = (
            shard_map.reached(ratings, first_wave)
            .groupBy("user_id")
            .agg(_collect_ratings())
        )
        processed = requests
        top_n_lists = self._visit(
            requests.join(histories, "user_id", "left"), self._shards.only(first_wave)
        )

        # Clipping makes even the lowest estimates tie at the scale's lower bound.
        ratings_agg = F.when(
            may_pass_threshold(scale.low)
            | shard_may_pass_threshold(self.variants, clipped_mean),
            _collect_ratings(),
        ).alias("rated")
        needs_scoring = F.col("rated").isNotNull()
        for wave in later_waves:
            top_n_lists = materialize(top_n_lists, "lists-so-far")
            shard_ratings = shard_map.reached(
                ratings.join(
                    disable_broadcast(get_score_thresholds(top_n_lists)), "user_id"
                ),
                wave,
            )
            user_shards = (
                shard_ratings.groupBy(*requests.columns, "bar", "bar_id")
                .agg(ratings_agg)
                .filter(needs_scoring | may_pass_threshold(clipped_mean))
            )
            user_shards = materialize(
                user_shards.select(*requests.columns, "rated"), "shard-visits"
            )
            processed = processed.union(user_shards.drop("rated"))
            top_n_lists = merge_top_n_lists(
                top_n_lists.union(
                    self._visit(
                        user_shards.filter(needs_scoring), self._shards.only(wave)
                    )
                ),
                _LIST_ORDER_SQL,
            )

        top_n_lists = materialize(top_n_lists, "lists-so-far")
        fallback_requests = shard_map.unreached(
            get_score_thresholds(top_n_lists).filter(may_pass_threshold(clipped_mean)),
            processed,
        )
        fallback_requests = fallback_requests.withColumn(
            "rated", F.lit(None).cast(histories.schema["rated"].dataType)
        )
        return merge_top_n_lists(
            top_n_lists.union(self._visit(fallback_requests, self._shards)),
            _LIST_ORDER_SQL,
        )

    def _visit(self, histories: DataFrame, shards: MovieShards) -> DataFrame:
        return shards.apply(
            _histories_to_arrays(histories), self._scorer.rank_candidates, LIST_SCHEMA
        )


def _single_shard_column() -> Column:
    return shard_for_movie("movie_id", 1).alias("shard")


def _collect_ratings() -> Column:
    return F.sort_array(F.collect_list(F.struct("movie_id", "rating"))).alias("rated")


def _group_histories(ratings: DataFrame, keys: list[str]) -> DataFrame:
    return _histories_to_arrays(ratings.groupBy(keys).agg(_collect_ratings()))


def _histories_to_arrays(histories: DataFrame) -> DataFrame:
    array_cols = {
        "seen": F.coalesce("rated.movie_id", F.array()),
        "ratings": F.coalesce("rated.rating", F.array()),
    }
    return histories.withColumns(array_cols).drop("rated")
