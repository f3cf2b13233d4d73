"""The cleaning job: read raw CSV files, write cleaned movie and rating tables, and report on data quality."""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.operators import cleaning
from matinee.operators.features import genre_features, with_feature_columns
from matinee.session import run_concurrently
from matinee.sources.csv import read_raw_movies, read_raw_ratings, write_csv
from matinee.sources.filesystem import require_paths
from matinee.sources.scratch import materialize
from matinee.validation import DataCheckError, require_positive, require_fraction

MOVIES_OUTPUT = "movies_cleaned"
RATINGS_OUTPUT = "ratings_cleaned"


@dataclass(frozen=True)
class CleaningSettings:
    """Feature options and data quality thresholds for the cleaning job.

    Attributes:
        tfidf: Add a TF-IDF column per genre to the movies.
        time_decay: Add a weight to each rating that halves every ``half_life_days``.
        strict: Fail without writing output if the orphan or duplicate ratio exceeds its threshold.
        movies_name: The name of the movies table in the output directory.
        ratings_name: The name of the ratings table in the output directory.
    """

    tfidf: bool = False
    time_decay: bool = True
    half_life_days: float = 365.0
    strict: bool = False
    max_orphan_ratio: float = 0.05
    max_duplicate_ratio: float = 0.20
    movies_name: str = MOVIES_OUTPUT
    ratings_name: str = RATINGS_OUTPUT

    def __post_init__(self) -> None:
        if (
            not self.movies_name
            or not self.ratings_name
            or self.movies_name == self.ratings_name
        ):
            raise ValueError("movies_name and ratings_name must be two different names")
        require_positive(half_life_days=self.half_life_days)
        require_fraction(
            max_orphan_ratio=self.max_orphan_ratio,
            max_duplicate_ratio=self.max_duplicate_ratio,
        )


@dataclass(frozen=True)
class CleaningReport:
    """Input, rejected and output row counts. Both ratios are fractions of all raw rating rows."""

    movies_input_rows: int
    movies_rows_removed_missing: int
    movies_rows_removed_invalid_movie_id: int
    movies_rows_removed_duplicates: int
    movies_output_rows: int
    ratings_input_rows: int
    ratings_rows_removed_missing: int
    ratings_rows_removed_invalid_numeric: int
    ratings_rows_removed_invalid_scale: int
    orphan_ratings_removed: int
    duplicate_ratings_removed: int
    ratings_output_rows: int
    orphan_ratio: float
    duplicate_ratio: float


class SavedTable(NamedTuple):
    """The path of saved CSV files, and the schema needed to read them back unchanged."""

    path: str
    schema: StructType


@dataclass(frozen=True)
class CleanedFiles:
    """The output paths and report of a cleaning run."""

    movies_path: str
    ratings_path: str
    report: CleaningReport


class QualityThresholdError(DataCheckError):
    """Raised in strict mode when the orphan or duplicate ratio exceeds its threshold."""

    def __init__(self, ratio_name: str, value: float, limit: float) -> None:
        super().__init__(f"{ratio_name} {value:.6g} is above the limit {limit:.6g}")
        self.ratio_name = ratio_name


class Delivery:
    """A batch of raw movies and ratings, each read and validated once for both the report and the outputs."""

    def __init__(self, raw_movies: DataFrame, raw_ratings: DataFrame) -> None:
        self._spark = raw_movies.sparkSession
        self._sifted_movies = materialize(
            cleaning.classify_movies(raw_movies), "sifted-movies"
        )
        self.movies = cleaning.get_accepted_movies(self._sifted_movies)
        self._sifted_ratings = materialize(
            cleaning.classify_ratings(raw_ratings, self.movies), "sifted-ratings"
        )
        self.ratings = cleaning.get_accepted_ratings(self._sifted_ratings)

    @classmethod
    def from_files(
        cls, spark: SparkSession, movies_path: str, ratings_path: str
    ) -> "Delivery":
        """Read the raw movies and ratings from CSV."""
        require_paths(spark, movies_path, ratings_path)
        readers = partial(read_raw_movies, spark, movies_path), partial(
            read_raw_ratings, spark, ratings_path
        )
        return cls(*run_concurrently(spark, *readers))

    @cached_property
    def report(self) -> CleaningReport:
        """The counts of accepted and rejected rows."""
        movie_counts = cleaning.count_by_verdict(self._sifted_movies)
        rating_counts = cleaning.count_by_verdict(self._sifted_ratings)
        return CleaningReport(
            movies_input_rows=movie_counts.total(),
            movies_rows_removed_missing=movie_counts[cleaning.MISSING],
            movies_rows_removed_invalid_movie_id=movie_counts[
                cleaning.INVALID_MOVIE_ID
            ],
            movies_rows_removed_duplicates=movie_counts[cleaning.DUPLICATE],
            movies_output_rows=movie_counts[cleaning.ACCEPTED],
            ratings_input_rows=rating_counts.total(),
            ratings_rows_removed_missing=rating_counts[cleaning.MISSING],
            ratings_rows_removed_invalid_numeric=rating_counts[
                cleaning.INVALID_NUMERIC
            ],
            ratings_rows_removed_invalid_scale=rating_counts[cleaning.INVALID_SCALE],
            orphan_ratings_removed=rating_counts[cleaning.ORPHAN],
            duplicate_ratings_removed=rating_counts[cleaning.DUPLICATE],
            ratings_output_rows=rating_counts[cleaning.ACCEPTED],
            orphan_ratio=rating_counts[cleaning.ORPHAN] / max(rating_counts.total(), 1),
            duplicate_ratio=rating_counts[cleaning.DUPLICATE]
            / max(rating_counts.total(), 1),
        )

    def save(
        self, output_dir: str, settings: CleaningSettings = CleaningSettings()
    ) -> CleanedFiles:
        """Enforce the quality thresholds in strict mode, then save both tables as CSV, overwriting existing output."""
        report = self.report
        thresholds = {
            "orphan_ratio": settings.max_orphan_ratio,
            "duplicate_ratio": settings.max_duplicate_ratio,
        }
        for name, threshold in thresholds.items():
            if settings.strict and getattr(report, name) > threshold:
                raise QualityThresholdError(name, getattr(report, name), threshold)

        saved_movies, saved_ratings = run_concurrently(
            self._spark,
            lambda: save_wide_movies(
                self.movies, output_dir, settings.tfidf, settings.movies_name
            ),
            lambda: save_ratings(
                self.featured_ratings(settings), output_dir, settings.ratings_name
            ),
        )
        return CleanedFiles(saved_movies.path, saved_ratings.path, report)

    def featured_ratings(
        self, settings: CleaningSettings = CleaningSettings()
    ) -> DataFrame:
        """Return the cleaned ratings with calendar, centring and optional time-decay features."""
        return cleaning.with_rating_features(
            self.ratings, settings.half_life_days if settings.time_decay else None
        )


def save_movies(movies: DataFrame, output_dir: str) -> SavedTable:
    """Save cleaned movies sorted by id."""
    return _save_csv(movies.orderBy("movie_id"), f"{output_dir}/{MOVIES_OUTPUT}")


def save_wide_movies(
    movies: DataFrame, output_dir: str, tfidf: bool, name: str = MOVIES_OUTPUT
) -> SavedTable:
    """Save cleaned movies sorted by id, with one column per genre feature and no limit on the column count."""
    features = materialize(genre_features(movies, tfidf), "genre-features")
    return _save_csv(with_feature_columns(movies, features), f"{output_dir}/{name}")


def save_ratings(
    ratings: DataFrame, output_dir: str, name: str = RATINGS_OUTPUT
) -> SavedTable:
    """Save cleaned ratings sorted by user and timestamp."""
    return _save_csv(
        ratings.orderBy("user_id", "rated_at", "movie_id"), f"{output_dir}/{name}"
    )


def _save_csv(rows: DataFrame, path: str) -> SavedTable:
    return SavedTable(write_csv(rows, path), rows.schema)
