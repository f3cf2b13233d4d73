"""Queries for cold-start fallback scoring, recommendations and routing."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.models.cold_start import (
    BLENDED_STRATEGY,
    COVERAGE_STRATEGY,
    STRATEGIES,
    ColdStartRanker,
    favourite_genres,
)
from matinee.models.popularity import Prior, blended_scores, genre_scores
from matinee.models.router import (
    decide_routes,
    select_injections,
    build_default_requests,
)
from matinee.operators.catalog import Catalog
from matinee.operators.lists import explode_lists
from matinee.operators.ratings import RatingSet, get_latest_ratings, movie_totals
from matinee.plans.serving import new_user_list, with_genre_coverage
from matinee.queries.inputs import SERVED_LIST_KEYS, QueryInputs
from matinee.session import run_concurrently
from matinee.sources.scratch import keeps_only_result, materialize

_log = logging.getLogger(__name__)


def movie_bayesian_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean and Bayesian average for each rated movie."""
    totals = _movie_totals(QueryInputs(spark, data_dir))
    prior = Prior.of(totals)
    return prior.smooth(totals).select(
        "movie_id",
        "rating_count",
        "rating_mean",
        F.lit(prior.mean).alias("global_mean"),
        F.lit(prior.count).alias("prior_count"),
        "bayesian_score",
    )


def genre_bayesian_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, mean and Bayesian average for each genre."""
    inputs = QueryInputs(spark, data_dir)
    totals = _movie_totals(inputs)
    return genre_scores(totals, inputs.catalog(), Prior.of(totals)).drop("rating_sum")


def cold_start_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Bayesian, genre trend and blended scores for each catalog movie."""
    inputs = QueryInputs(spark, data_dir)
    return blended_scores(_movie_totals(inputs), inputs.catalog()).drop("genres")


@keeps_only_result
def cold_start_blended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unseen movies by blended score for each target user."""
    inputs = QueryInputs(spark, data_dir)
    recommendations = inputs.ranker().recommend(
        build_default_requests(inputs.table("target_users")).drop("preferences"),
        BLENDED_STRATEGY,
    )
    return explode_lists(
        recommendations.withColumnRenamed("request_id", "user_id"), "user_id"
    )


@keeps_only_result
def cold_start_preferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies by blended score for each request, boosting its preferred genres."""
    return _recommend_for_requests(QueryInputs(spark, data_dir), BLENDED_STRATEGY)


@keeps_only_result
def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend popular movies for each request, prioritizing those that increase genre coverage."""
    return _recommend_for_requests(QueryInputs(spark, data_dir), COVERAGE_STRATEGY)


@keeps_only_result
def cold_start_genre_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity-based recommendations for a new user, with titles and the number of genres covered."""
    entries = new_user_list(QueryInputs(spark, data_dir).ranker(), COVERAGE_STRATEGY)
    return with_genre_coverage(
        entries.select("list_rank", "movie_id", "title", "genres", "score")
    )


@keeps_only_result
def raw_to_cold_start_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate new-user recommendations with each strategy, using only the raw batch as input."""
    delivery = QueryInputs(spark, data_dir).delivery()
    ranker = ColdStartRanker(RatingSet.of(delivery.ratings), Catalog(delivery.movies))
    blended, coverage = run_concurrently(
        spark, *[partial(new_user_list, ranker, strategy) for strategy in STRATEGIES]
    )
    return blended.union(coverage).select(
        "strategy", "list_rank", "movie_id", "score", "title_clean", "release_year"
    )


def user_preferred_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most frequently rated genres."""
    inputs = QueryInputs(spark, data_dir)
    return favourite_genres(
        get_latest_ratings(inputs.table("ratings")), inputs.catalog()
    )


def route_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each request to the personalized model or the fallback, and log the request count per route."""
    inputs = QueryInputs(spark, data_dir)
    decisions = decide_routes(
        inputs.requests(), get_latest_ratings(inputs.table("ratings"))
    )
    decisions = materialize(
        decisions.select(
            "request_id", "user_id", "history_size", "route", "may_inject"
        ),
        "routes",
    )
    _log.info(
        "requests per route: %s", dict(decisions.groupBy("route").count().collect())
    )
    return decisions


@keeps_only_result
def injection_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most popular unseen movie to replace the last item of each list served to a heavy user."""
    inputs = QueryInputs(spark, data_dir)
    return select_injections(
        inputs.served_lists(), SERVED_LIST_KEYS, inputs.ranker(), COVERAGE_STRATEGY
    )


@keeps_only_result
def injection_blended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top unseen movie, boosted by favorite genres, for the last slot of each list served to a heavy user."""
    inputs = QueryInputs(spark, data_dir)
    return select_injections(
        inputs.served_lists(), SERVED_LIST_KEYS, inputs.ranker(), BLENDED_STRATEGY
    )


def _recommend_for_requests(inputs: QueryInputs, strategy: str) -> DataFrame:
    requests = inputs.requests().filter("user_id IS NOT NULL")
    return explode_lists(inputs.ranker().recommend(requests, strategy), "request_id")


def _movie_totals(inputs: QueryInputs) -> DataFrame:
    return materialize(
        movie_totals(get_latest_ratings(inputs.table("ratings"))), "movie-totals"
    )
