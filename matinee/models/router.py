"""Route recommendation requests to a personalized model or the cold-start fallback."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import deterministic_uniform
from matinee.functions.text import to_lowercase_set, preference_set
from matinee.models.base import Recommender, build_user_requests
from matinee.models.cold_start import (
    BLENDED_STRATEGY,
    ColdStartRanker,
    favourite_genres,
)
from matinee.operators.lists import DEFAULT_LIST_SIZE
from matinee.operators.ratings import of_users, with_history_size
from matinee.session import disable_broadcast
from matinee.sources.scratch import materialize
from matinee.validation import require_at_least, require_columns, require_fraction

# Request routes and the source labels of the recommendation lists.
REJECTED = "rejected"
EMPTY = "empty"
PERSONALIZED = "personalized_model"
INJECTED = "personalized_model_with_cold_start_injection"
FALLBACK = "cold_start_fallback"

_FALLBACK_REQUEST_COLUMNS = [
    "request_id",
    "user_id",
    "preferences",
    "movie_ids AS offered",
]


@dataclass(frozen=True)
class RoutingSettings:
    """Settings for request routing and cold-start injection.

    Attributes:
        min_history: Users with fewer ratings get the fallback list.
        heavy_history: Users with at least this many ratings are eligible for an injection.
        injection_probability: The probability that a heavy user's list ends in a fallback movie, which adds
            a recommendation that the model would not have chosen.
    """

    min_history: int = 2
    heavy_history: int = 20
    injection_probability: float = 0.3
    seed: int = 42

    def __post_init__(self) -> None:
        require_at_least(
            1, min_history=self.min_history, heavy_history=self.heavy_history
        )
        require_fraction(injection_probability=self.injection_probability)


def deduplicate_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate a request log and return ``request_id, user_id, top_n, preferences``."""
    columns = ["request_id", "user_id", "top_n", "preferred_genres"]
    require_columns(request_log.columns, columns, "the request table")
    return (
        request_log.select(columns)
        .distinct()
        .select(
            "request_id",
            "user_id",
            F.coalesce("top_n", F.lit(DEFAULT_LIST_SIZE)).cast("int").alias("top_n"),
            preference_set(F.col("preferred_genres")).alias("preferences"),
        )
    )


def build_default_requests(
    users: DataFrame, top_n: int = DEFAULT_LIST_SIZE
) -> DataFrame:
    """Build one request with empty preferences for each distinct user."""
    return build_user_requests(users, top_n).selectExpr(
        "user_id AS request_id",
        "user_id",
        "top_n",
        "CAST(array() AS array<string>) AS preferences",
    )


def decide_routes(
    requests: DataFrame,
    ratings: DataFrame,
    settings: RoutingSettings = RoutingSettings(),
) -> DataFrame:
    """Add ``history_size``, ``route`` and ``may_inject`` to deduplicated requests."""
    history_size = F.col("history_size")
    route = (
        F.when(F.col("user_id").isNull(), REJECTED)
        .when(F.col("top_n") < 1, EMPTY)
        .when(history_size >= settings.min_history, PERSONALIZED)
        .otherwise(FALLBACK)
    )
    may_inject = (route == PERSONALIZED) & (history_size >= settings.heavy_history)
    enriched_requests = with_history_size(requests, of_users(ratings, requests))
    return enriched_requests.withColumns({"route": route, "may_inject": may_inject})


def select_injections(
    recommendations: DataFrame,
    keys: Sequence[str],
    ranker: ColdStartRanker,
    strategy: str,
    settings: RoutingSettings = RoutingSettings(),
) -> DataFrame:
    """Select the fallback movie that would replace the last entry in each list of a heavy user.

    Returns the ``keys`` and ``list_rank, replaced_movie_id, movie_id, score``. Lists with no candidate are omitted.
    """
    eligible_lists = with_history_size(recommendations, ranker.ratings.rows).filter(
        F.col("history_size") >= settings.heavy_history
    )
    eligible_lists = materialize(
        eligible_lists.withColumn("request_id", F.struct(*keys)), "heavy-lists"
    )
    injections = ranker.recommend(
        _build_injection_requests(eligible_lists, ranker, strategy), strategy
    )
    injections = injections.selectExpr(
        "request_id", "movie_ids[0] AS movie_id", "scores[0] AS score"
    )
    return eligible_lists.join(injections, "request_id").selectExpr(
        "request_id.*",
        "greatest(size(movie_ids), 1) AS list_rank",
        "try_element_at(movie_ids, -1) AS replaced_movie_id",
        "movie_id",
        "score",
    )


def _build_injection_requests(
    recommendations: DataFrame, ranker: ColdStartRanker, strategy: str
) -> DataFrame:
    """For each ``request_id, user_id, movie_ids`` row, build a request for one fallback movie not in the list.

    With the blended strategy, missing or empty ``preferences`` default to the user's favourite genres.
    """
    if "preferences" not in recommendations.columns:
        recommendations = recommendations.withColumn(
            "preferences", F.array().cast("array<string>")
        )
    if strategy == BLENDED_STRATEGY:
        favourites = (
            favourite_genres(ranker.ratings.of_users(recommendations), ranker.catalog)
            .groupBy("user_id")
            .agg(to_lowercase_set(F.collect_list("genre")).alias("favourites"))
        )
        inferred = F.when(F.size("preferences") == 0, F.col("favourites"))
        recommendations = recommendations.join(
            favourites, "user_id", "left"
        ).withColumn("preferences", F.coalesce(inferred, "preferences"))
    return recommendations.selectExpr(*_FALLBACK_REQUEST_COLUMNS, "1 AS top_n")


@dataclass(frozen=True)
class Router:
    """Combines a model's first variant with that model's fallback strategy."""

    model: Recommender
    ranker: ColdStartRanker
    settings: RoutingSettings = RoutingSettings()

    def answer(self, requests: DataFrame) -> DataFrame:
        """Build one recommendation list for each deduplicated request with a non-null ``user_id``.

        Returns ``request_id, user_id, history_size, source, is_fallback, movie_ids, scores``, plus
        ``base_movie_ids``, the list before any injection. Users unknown to the model get the fallback list.
        """
        strategy = self.model.fallback_strategy
        routed = self._with_model_lists(requests)
        cold_start_requests = routed.filter(F.col("route") == FALLBACK).selectExpr(
            *_FALLBACK_REQUEST_COLUMNS, "top_n"
        )
        fallback_requests = cold_start_requests.unionByName(
            _build_injection_requests(routed.filter("inject"), self.ranker, strategy)
        )
        fallback_lists = self.ranker.recommend(fallback_requests, strategy).toDF(
            "request_id", "extra_movie_ids", "extra_scores"
        )

        is_fallback = F.col("route") == FALLBACK
        has_fallback_list = F.col("extra_movie_ids").isNotNull()
        source = (
            F.when(is_fallback, f"{FALLBACK}:{strategy}")
            .when(has_fallback_list, INJECTED)
            .otherwise(F.col("route"))
        )
        return routed.join(fallback_lists, "request_id", "left").select(
            "request_id",
            "user_id",
            "history_size",
            source.alias("source"),
            is_fallback.alias("is_fallback"),
            _replace_last_entry("movie_ids").alias("movie_ids"),
            _replace_last_entry("scores").alias("scores"),
            F.when(is_fallback, _replace_last_entry("movie_ids"))
            .otherwise(F.col("movie_ids"))
            .alias("base_movie_ids"),
        )

    def _with_model_lists(self, requests: DataFrame) -> DataFrame:
        """Materialize each request with its final route, injection flag and model recommendations, if any."""
        settings = self.settings
        initial_routes = decide_routes(
            requests.filter("user_id IS NOT NULL"), self.ranker.ratings.rows, settings
        )
        initial_routes = materialize(initial_routes, "routes")
        is_personalized = F.col("route") == PERSONALIZED
        user_requests = (
            initial_routes.filter(is_personalized)
            .groupBy("user_id")
            .agg(F.max("top_n").alias("top_n"))
        )
        model_lists = self.model.recommend(user_requests).filter("variant = 0")

        is_unknown_user = is_personalized & F.col("movie_ids").isNull()
        is_sampled = (
            deterministic_uniform(settings.seed, "injection", "request_id")
            < settings.injection_probability
        )
        routed = initial_routes.join(
            disable_broadcast(model_lists), "user_id", "left"
        ).select(
            "request_id",
            "user_id",
            "history_size",
            "top_n",
            "preferences",
            F.when(is_unknown_user, FALLBACK).otherwise(F.col("route")).alias("route"),
            (F.col("may_inject") & is_sampled & ~is_unknown_user).alias("inject"),
            F.expr(
                "coalesce(slice(movie_ids, 1, greatest(top_n, 0)), array()) AS movie_ids"
            ),
            F.expr("coalesce(slice(scores, 1, greatest(top_n, 0)), array()) AS scores"),
        )
        return materialize(routed, "model-lists")


def _replace_last_entry(column_name: str) -> Column:
    """Replace the last element of an array column with the fallback entries, if there are any."""
    head = F.slice(column_name, 1, F.greatest(F.size(column_name) - 1, F.lit(0)))
    return F.coalesce(F.concat(head, f"extra_{column_name}"), column_name)
