"""Queries that serve routed recommendation lists for requests and for the export template."""

from pyspark.sql import DataFrame, SparkSession

from matinee.models.families import fit_router
from matinee.models.router import RoutingSettings
from matinee.operators.lists import explode_lists
from matinee.plans.cleaning import CleaningSettings, Delivery
from matinee.plans.export import (
    TITLES_OUTPUT,
    export_lists,
    read_template_header,
    to_wide_titles,
)
from matinee.plans.serving import serve_requests, load_training_files, traffic_by_source
from matinee.queries.inputs import SERVED_LIST_KEYS, QueryInputs
from matinee.session import run_concurrently
from matinee.sources.csv import read_csv, read_template, write_csv
from matinee.sources.scratch import keeps_only_result


@keeps_only_result
def infer_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests with the item-based KNN model, using the popularity fallback and injection."""
    return _run_inference(QueryInputs(spark, data_dir), "knn")


@keeps_only_result
def infer_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests with the matrix-factorisation model, using the popularity fallback and injection."""
    return _run_inference(QueryInputs(spark, data_dir), "factor").drop("base_movie_id")


@keeps_only_result
def infer_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests with the feature-hybrid model, using the blended fallback and injection."""
    return _run_inference(QueryInputs(spark, data_dir), "hybrid").drop("base_movie_id")


@keeps_only_result
def recommendation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, users and recommended movies per source when serving with the item-based KNN model."""
    inputs = QueryInputs(spark, data_dir)
    return traffic_by_source(
        fit_router("knn", inputs.train(), inputs.catalog()).answer(inputs.requests())
    )


@keeps_only_result
def submission_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ten item-based KNN recommendations per template user, without injection."""
    routing = RoutingSettings(injection_probability=0)
    return _export_recommendations(
        QueryInputs(spark, data_dir), "knn", routing, titles=False
    ).drop("is_fallback")


@keeps_only_result
def submission_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ten matrix-factorisation recommendations per template user, as both IDs and titles."""
    return _export_recommendations(
        QueryInputs(spark, data_dir), "factor", RoutingSettings(), titles=True
    )


@keeps_only_result
def submission_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ten feature-hybrid recommendations per template user."""
    return _export_recommendations(
        QueryInputs(spark, data_dir), "hybrid", RoutingSettings(), titles=False
    )


def submission_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the served lists to CSV with titles instead of IDs, then read them back."""
    inputs = QueryInputs(spark, data_dir)
    titles_df = to_wide_titles(
        inputs.served_lists(), SERVED_LIST_KEYS, inputs.catalog()
    )
    return read_csv(
        spark,
        write_csv(titles_df, f"{inputs.output_dir()}/{TITLES_OUTPUT}"),
        titles_df.schema,
    )


@keeps_only_result
def raw_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw files, fit the feature-hybrid model on the saved tables, and fill the export template.

    The template uses ``userId`` in its header. Returns one row per template row and recommended movie.
    """
    inputs = QueryInputs(spark, data_dir)
    output_dir = inputs.output_dir()
    delivery = Delivery.from_files(spark, *inputs.as_csv("movies_raw", "ratings_raw"))
    cleaned = delivery.save(output_dir, CleaningSettings(tfidf=True))
    train, catalog = load_training_files(
        spark, cleaned.ratings_path, cleaned.movies_path
    )

    template_path = write_csv(
        inputs.table("target_users").withColumnRenamed("user_id", "userId"),
        inputs.output_dir(),
    )
    template_df = read_template(spark, template_path)
    header = read_template_header(spark, template_path)
    lists_df = export_lists(
        fit_router("hybrid", train, catalog), template_df, output_dir, header=header
    ).lists
    metadata_cols = ["user_id", "history_size", "is_fallback", "source"]
    exploded_df = explode_lists(
        template_df.join(lists_df, "user_id"), "line_no", *metadata_cols
    )
    return catalog.attach(exploded_df, catalog.titles(), ["line_no"]).select(
        "line_no", "list_rank", *metadata_cols, "movie_id", "score", "title"
    )


def _run_inference(inputs: QueryInputs, model: str) -> DataFrame:
    train, catalog = load_training_files(
        inputs.spark, *inputs.as_csv("ratings", "movies")
    )
    return serve_requests(
        fit_router(model, train, catalog), inputs.table("list_requests")
    )


def _export_recommendations(
    inputs: QueryInputs, model: str, routing: RoutingSettings, titles: bool
) -> DataFrame:
    router, template_df = run_concurrently(
        inputs.spark,
        lambda: fit_router(model, inputs.train(), inputs.catalog(), routing),
        lambda: read_template(inputs.spark, *inputs.as_csv("target_users")),
    )
    return export_lists(router, template_df, inputs.output_dir(), titles=titles).rows
