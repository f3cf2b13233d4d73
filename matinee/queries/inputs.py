"""Load the tables in a data directory and convert them to job inputs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matinee.evaluation.evaluator import Evaluator
from matinee.evaluation.prediction_metrics import filter_valid_predictions
from matinee.models.cold_start import ColdStartRanker
from matinee.models.router import deduplicate_requests
from matinee.operators.catalog import Catalog
from matinee.operators.cleaning import get_accepted_movies, classify_movies
from matinee.operators.lists import lists_from_slots
from matinee.operators.ratings import RatingSet, get_latest_ratings
from matinee.plans.cleaning import Delivery
from matinee.session import run_concurrently, get_parallelism
from matinee.sources.csv import write_csv
from matinee.sources.scratch import materialize, scratch_path
from matinee.sources.tables import load_table
from matinee.streaming.base import read_file_stream

# Key columns that identify a logged model and a served list, respectively.
MODEL_KEYS = ["model_name"]
SERVED_LIST_KEYS = ["model_name", "user_id"]


@dataclass(frozen=True)
class QueryInputs:
    """Loader for the tables in ``data_dir``. Results are not cached between calls."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Load a table without transforming it."""
        return load_table(self.spark, self.data_dir, name)

    def train(self) -> RatingSet:
        """Return the latest ratings from the training log."""
        return RatingSet.from_log(self.table("ratings"))

    def holdout(self) -> DataFrame:
        """Return the latest ratings from the holdout log."""
        return get_latest_ratings(self.table("holdout_ratings"))

    def catalog(self, tfidf: bool = False) -> Catalog:
        """Load the stored movie catalog."""
        return Catalog(self.table("movies"), tfidf)

    def ranker(self) -> ColdStartRanker:
        """Return a cold-start ranker fitted on the latest training ratings."""
        return ColdStartRanker(self.train(), self.catalog())

    def evaluator(self) -> Evaluator:
        """Return an evaluator for models fitted on the latest training ratings."""
        return Evaluator(self.train(), self.catalog())

    def requests(self) -> DataFrame:
        """Return the deduplicated recommendation requests."""
        return deduplicate_requests(self.table("list_requests"))

    def logged_predictions(self) -> DataFrame:
        """Return the valid predictions logged by external models."""
        return filter_valid_predictions(self.table("prediction_log"))

    def served_lists(self) -> DataFrame:
        """Return the top 10 movies of each list served by an external model."""
        return lists_from_slots(self.table("served_lists"), SERVED_LIST_KEYS)

    def delivery(self) -> Delivery:
        """Load and clean the raw batch of movies and ratings."""
        return Delivery(self.table("movies_raw"), self.table("ratings_raw"))

    def delivered_movies(self) -> DataFrame:
        """Return the cleaned movies from the raw batch."""
        return get_accepted_movies(
            materialize(classify_movies(self.table("movies_raw")), "sifted-movies")
        )

    def as_csv(self, *names: str) -> list[str]:
        """Export tables for a job that reads CSV files, and return their paths."""
        export_tasks = [
            partial(write_csv, self.table(name), scratch_path(self.spark, name))
            for name in names
        ]
        return run_concurrently(self.spark, *export_tasks)

    def as_stream(self, name: str, batches: int = 3) -> DataFrame:
        """Replay a table as a file stream in several micro-batches, as in a streaming backfill."""
        source_dir = scratch_path(self.spark, name)
        files_per_batch = get_parallelism(self.spark)
        self.table(name).repartition(batches * files_per_batch).write.parquet(
            source_dir
        )
        return read_file_stream(self.spark, source_dir, name, files_per_batch)

    def output_dir(self) -> str:
        """Return a new output directory that is not cleaned up with the job's intermediate tables."""
        return scratch_path(self.spark, "output", scoped=False)
