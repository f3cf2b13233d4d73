"""Schemas and loader for the rating service's tables, stored as ``<data folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "holdout_ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies_raw": "line_no bigint, movie_id string, title string, genres string",
    "ratings_raw": "line_no bigint, user_id string, movie_id string, rating string, rated_at string",
    "target_users": "line_no bigint, user_id bigint",
    "list_requests": (
        "request_id bigint, user_id bigint, top_n int, preferred_genres string, requested_at timestamp"
    ),
    "prediction_log": (
        "user_id bigint, movie_id bigint, model_name string, true_rating double, "
        "predicted_rating double, predicted_score double, scored_at timestamp"
    ),
    "served_lists": "user_id bigint, model_name string, slot int, movie_id bigint",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
