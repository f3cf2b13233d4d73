"""Streaming job that serves recommendation requests from cold-start users."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.models.cold_start import BLENDED_STRATEGY, ColdStartRanker
from matinee.models.router import RoutingSettings, deduplicate_requests
from matinee.sources.scratch import materialize
from matinee.sources.versions import KeyedTable
from matinee.streaming.base import StreamJob


class FallbackRecommendationStream(StreamJob):
    """Appends one blended fallback list per request from a new or low-activity user.

    Requests are deduplicated using Spark's state store. Ratings are read once at startup to materialize
    the active user IDs and the short rating histories of the remaining users.
    """

    source_table = "list_requests"

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        ranker: ColdStartRanker,
        settings: RoutingSettings = RoutingSettings(),
    ) -> None:
        super().__init__(spark, state_dir)
        schema = "request_id bigint, user_id bigint, movie_ids array<bigint>"
        self._answers = KeyedTable(
            spark, f"{state_dir}/answers", schema, ["request_id"]
        )
        ratings = ranker.ratings.rows
        active_users = (
            ratings.groupBy("user_id")
            .count()
            .filter(F.col("count") >= settings.min_history)
        )
        self._active_users = materialize(active_users.select("user_id"), "active-users")
        short_histories = materialize(
            ratings.join(self._active_users, "user_id", "left_anti"), "short-histories"
        )
        self._ranker = ColdStartRanker(
            replace(ranker.ratings, rows=short_histories),
            ranker.catalog,
            ranker.settings,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_requests(stream.filter("user_id IS NOT NULL")).filter(
            "top_n > 0"
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        cold_requests = materialize(
            batch.join(self._active_users, "user_id", "left_anti"), "cold-requests"
        )
        responses = cold_requests.join(
            self._ranker.recommend(cold_requests, BLENDED_STRATEGY),
            "request_id",
            "left",
        )
        self._answers.upsert(
            responses.withColumn("movie_ids", F.coalesce("movie_ids", F.array())),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._answers.read()
