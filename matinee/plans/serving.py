"""Evaluation and inference jobs. Both fit a model and its cold-start fallback from prepared CSV files."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from matinee.evaluation.evaluator import Evaluator
from matinee.evaluation.prediction_metrics import MetricSettings
from matinee.functions.text import trim
from matinee.models.cold_start import ColdStartRanker
from matinee.models.families import MODEL_FAMILIES, fit_router
from matinee.models.router import Router, RoutingSettings, deduplicate_requests
from matinee.operators.catalog import Catalog
from matinee.operators.lists import (
    DEFAULT_LIST_SIZE,
    UNKNOWN_TITLE,
    explode_lists,
    lookup_list_titles,
)
from matinee.operators.ratings import RatingSet, get_latest_ratings
from matinee.session import run_concurrently
from matinee.sources.csv import read_movies, read_ratings
from matinee.sources.filesystem import require_paths
from matinee.sources.scratch import materialize, scratch_scope
from matinee.validation import DataCheckError, require_choice


def load_training_files(
    spark: SparkSession, train_path: str, movies_path: str
) -> tuple[RatingSet, Catalog]:
    """Load the training ratings and the movie catalog, parsing each file only once."""
    require_paths(spark, train_path, movies_path)
    train, catalog = run_concurrently(
        spark,
        lambda: RatingSet.from_log(read_ratings(spark, train_path)),
        lambda: load_catalog(spark, movies_path),
    )
    return train, catalog


def load_catalog(spark: SparkSession, movies_path: str) -> Catalog:
    """Load the catalog from a prepared movies file. Movie IDs must be non-null and unique."""
    return _build_validated_catalog(read_movies(spark, movies_path))


def evaluate_files(
    spark: SparkSession,
    model_name: str,
    train_path: str,
    validation_path: str,
    movies_path: str,
    metric_settings: MetricSettings = MetricSettings(),
    routing_settings: RoutingSettings = RoutingSettings(),
) -> tuple[Router, Row]:
    """Fit the named model and its fallback, then evaluate them with routing on all validation users.

    Returns ``(router, metrics)``. The router can be reused to serve requests without refitting.
    """
    require_choice("model", model_name, MODEL_FAMILIES)
    validation = get_latest_ratings(read_ratings(spark, validation_path))
    train, catalog = load_training_files(spark, train_path, movies_path)
    evaluator = Evaluator(train, catalog, metric_settings)
    router, _ = run_concurrently(
        spark,
        lambda: fit_router(model_name, train, catalog, routing_settings),
        lambda: evaluator.genre_space,
    )
    with scratch_scope(spark):
        return (
            router,
            evaluator.evaluate_routed(router, validation).drop("variant").first(),
        )


def serve_requests(router: Router, request_log: DataFrame) -> DataFrame:
    """Return one row per request and recommended movie, with its title and the pre-injection movie ID."""
    recommendations = router.answer(deduplicate_requests(request_log))
    entries = explode_lists(
        recommendations,
        "request_id",
        "user_id",
        "source",
        "is_fallback",
        "base_movie_ids",
    )
    catalog = router.ranker.catalog
    return catalog.attach(entries, catalog.titles(), ["request_id"]).select(
        "request_id",
        "list_rank",
        "user_id",
        "is_fallback",
        F.try_element_at("base_movie_ids", "list_rank").alias("base_movie_id"),
        "movie_id",
        "score",
        F.coalesce("title", F.lit(UNKNOWN_TITLE)).alias("title"),
        "source",
    )


def serve_lists_with_titles(router: Router, request_log: DataFrame) -> DataFrame:
    """Return one row per request that has a user ID, with pre- and post-injection lists, scores and titles."""
    recommendations = materialize(
        router.answer(deduplicate_requests(request_log)), "answers"
    )
    titles = lookup_list_titles(
        recommendations, ["request_id"], router.ranker.catalog, UNKNOWN_TITLE
    )
    return recommendations.join(titles, "request_id").select(
        "request_id",
        "user_id",
        "is_fallback",
        "source",
        "base_movie_ids",
        "movie_ids",
        "scores",
        "titles",
    )


def traffic_by_source(responses: DataFrame) -> DataFrame:
    """Aggregate router responses into ``request_count, user_count, entry_count`` per ``source``."""
    return responses.groupBy("source").agg(
        F.count("*").alias("request_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.sum(F.size("movie_ids")).alias("entry_count"),
    )


def new_user_list(
    ranker: ColdStartRanker, strategy: str, top_n: int = DEFAULT_LIST_SIZE
) -> DataFrame:
    """Return ``strategy, list_rank, score`` and the catalog columns for each movie recommended to a new user."""
    entries = explode_lists(
        ranker.for_new_user(strategy, top_n).withColumn("strategy", F.lit(strategy)),
        "strategy",
    )
    return entries.join(ranker.catalog.movies, "movie_id")


def with_genre_coverage(entries: DataFrame) -> DataFrame:
    """Add ``genres_covered``, the number of distinct trimmed genre labels in a single recommendation list."""
    entries = materialize(entries, "list-entries")
    labels = entries.select(F.explode(F.split("genres", r"\|")).alias("label"))
    genre_count = labels.agg(
        F.count_distinct(F.nullif(trim(F.col("label")), F.lit(""))).cast("int")
    )
    return entries.withColumn("genres_covered", genre_count.scalar())


def _build_validated_catalog(movies: DataFrame) -> Catalog:
    movies = materialize(movies, "movies")
    row_count, distinct_id_count = movies.agg(
        F.count("*"), F.count_distinct("movie_id")
    ).first()
    if row_count != distinct_id_count:
        raise DataCheckError(
            f"{row_count - distinct_id_count} movies have a missing or repeated id; clean the file first"
        )
    return Catalog(movies)
