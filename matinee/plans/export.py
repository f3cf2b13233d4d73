"""The export job: write recommendations for every user in a template as wide CSV files of movie ids and titles."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.models.router import Router, build_default_requests
from matinee.operators.catalog import Catalog
from matinee.operators.lists import (
    DEFAULT_LIST_SIZE,
    lookup_list_titles,
    to_recommendation_columns,
    recommendation_column_names,
)
from matinee.operators.ratings import USER_MOVIE_KEYS
from matinee.session import run_concurrently
from matinee.sources.csv import HEADER_ALIASES, read_header, write_csv
from matinee.sources.scratch import materialize
from matinee.validation import DataCheckError, require_at_least, require_columns

IDS_OUTPUT = "recommendations"
TITLES_OUTPUT = "recommendation_titles"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """The outputs and statistics of an export run.

    Attributes:
        rows: ``line_no, user_id, is_fallback, source`` and the recommendation columns per template row.
        lists: The router's recommendation list for each distinct user.
        paths: The output paths, keyed by output name.
        lists_per_source: The number of template rows served by each source.
        empty_cells: The null count per recommendation column, caused by lists with too few candidates.
    """

    rows: DataFrame
    lists: DataFrame
    paths: dict[str, str]
    lists_per_source: dict[str, int]
    empty_cells: dict[str, int]


def read_template_header(
    spark: SparkSession, path: str, top_n: int = DEFAULT_LIST_SIZE
) -> list[str]:
    """Return the template's user column name followed by ``top_n`` recommendation column names.

    The template's other column names are used if there are exactly ``top_n`` of them, and the defaults otherwise.
    """
    columns = [name for name in read_header(spark, path) if name != "line_no"]
    rec_columns = [
        name for name in columns if HEADER_ALIASES.get(name, name) != "user_id"
    ]
    return [name for name in columns if name not in rec_columns] + (
        rec_columns if len(rec_columns) == top_n else recommendation_column_names(top_n)
    )


def export_lists(
    router: Router,
    template: DataFrame,
    output_dir: str,
    top_n: int = DEFAULT_LIST_SIZE,
    titles: bool = True,
    header: Sequence[str] | None = None,
) -> ExportResult:
    """Generate recommendations for each ``line_no, user_id`` template row, validate them, and save them in order.

    ``header`` sets the output column names, in the format returned by :func:`read_template_header`.
    """
    require_at_least(1, top_n=top_n)
    require_columns(template.columns, ["line_no", "user_id"], "the template")
    spark = template.sparkSession
    rec_columns = recommendation_column_names(top_n)
    recommendations = materialize(
        router.answer(build_default_requests(template, top_n)), "exported-lists"
    )
    rows = template.join(recommendations, "user_id").select(
        "line_no",
        "user_id",
        "is_fallback",
        "source",
        *to_recommendation_columns("movie_ids", top_n),
    )
    source_counts, expected_count, _ = run_concurrently(
        spark,
        rows.groupBy("source")
        .agg(
            F.count("*").alias("lists"),
            *[F.count(name).alias(name) for name in rec_columns],
        )
        .collect,
        template.count,
        lambda: check_no_rated_movies(recommendations, router.ranker.ratings.rows),
    )
    lists_per_source = {row["source"]: row["lists"] for row in source_counts}
    if sum(lists_per_source.values()) != expected_count:
        raise DataCheckError(
            f"{sum(lists_per_source.values())} lists for {expected_count} template rows"
        )

    outputs = {IDS_OUTPUT: rows}
    if titles:
        outputs[TITLES_OUTPUT] = template.join(
            to_wide_titles(recommendations, ["user_id"], router.ranker.catalog, top_n),
            "user_id",
        )
    writers = [
        lambda name=name: _save_csv(
            outputs[name], f"{output_dir}/{name}", rec_columns, header
        )
        for name in outputs
    ]
    paths = dict(zip(outputs, run_concurrently(spark, *writers)))
    empty_cells = {
        name: expected_count - sum(row[name] for row in source_counts)
        for name in rec_columns
    }
    _log.info("lists per source: %s; empty cells: %s", lists_per_source, empty_cells)
    return ExportResult(rows, recommendations, paths, lists_per_source, empty_cells)


def to_wide_titles(
    recommendations: DataFrame,
    keys: Sequence[str],
    catalog: Catalog,
    top_n: int = DEFAULT_LIST_SIZE,
) -> DataFrame:
    """Return each list's keys and movie titles, with one column per recommendation."""
    return lookup_list_titles(recommendations, keys, catalog).select(
        *keys, *to_recommendation_columns("titles", top_n)
    )


def check_no_rated_movies(recommendations: DataFrame, ratings: DataFrame) -> None:
    """Raise :class:`DataCheckError` if a user is recommended a movie they have already rated."""
    recommended_pairs = recommendations.select(
        "user_id", F.explode("movie_ids").alias("movie_id")
    )
    violation = recommended_pairs.join(ratings, USER_MOVIE_KEYS, "left_semi").first()
    if violation is not None:
        raise DataCheckError(
            f"user {violation.user_id} has already rated the listed movie {violation.movie_id}"
        )


def _save_csv(
    rows: DataFrame, path: str, rec_columns: Sequence[str], header: Sequence[str] | None
) -> str:
    ordered = rows.orderBy("line_no").drop("line_no", "is_fallback", "source")
    if ordered.columns != ["user_id", *rec_columns]:
        raise DataCheckError(f"unexpected export columns: {ordered.columns}")
    return write_csv(ordered.toDF(*header or ordered.columns), path)
