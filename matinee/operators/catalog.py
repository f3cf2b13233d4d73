"""The movie catalogue used by models, fallback lists and metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.text import genre_set
from matinee.operators.features import genre_features, item_features
from matinee.operators.ordering import with_global_row_number
from matinee.operators.ratings import USER_MOVIE_KEYS
from matinee.operators.skew import lookup_join
from matinee.session import run_concurrently
from matinee.sources.scratch import materialize, job_cached_property
from matinee.validation import DataCheckError, require_columns


class Catalog:
    """Movies with unique ids, and the tables derived from them, each computed at most once.

    Args:
        movies: ``movie_id, title, genres``, or a wide table with ``genre_*`` and ``release_year`` columns.
        tfidf: Add TF-IDF weights when the features are derived from ``genres``.
    """

    def __init__(self, movies: DataFrame, tfidf: bool = False) -> None:
        require_columns(movies.columns, ["movie_id"], "the movie table")
        self.movies = movies.withColumn("movie_id", F.col("movie_id").cast("bigint"))
        self._tfidf = tfidf

    @job_cached_property
    def _extent(self) -> tuple[int, int]:
        """The movie count and an upper bound on the mean size of a title and genre array, in 8-byte words."""
        text_columns = [
            F.col(name) for name in ("title", "genres") if name in self.movies.columns
        ]
        text = F.concat_ws("|", *text_columns)
        row_width = F.octet_length(text) / 8 + 2 * F.size(F.split(text, r"\|")) + 4
        num_movies, mean_row_width = self.movies.agg(
            F.count("*"), F.ceil(F.avg(row_width))
        ).first()
        return num_movies, mean_row_width or 0

    @property
    def size(self) -> int:
        """The number of movies."""
        return self._extent[0]

    @job_cached_property
    def features(self) -> DataFrame:
        """The genre and year features used by the hybrid model."""
        return materialize(item_features(self.movies, self._tfidf), "item-features")

    @job_cached_property
    def genre_features(self) -> DataFrame:
        """The genre features that metrics use to compare movies."""
        return materialize(genre_features(self.movies, self._tfidf), "genre-features")

    def ids(self) -> DataFrame:
        """Return the ``movie_id`` of every movie."""
        return self.movies.select("movie_id")

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to movies in the catalogue. Requires ``user_id`` and ``movie_id`` columns."""
        return lookup_join(
            df, self.ids(), "movie_id", ["user_id"], self.size, 1, "left_semi"
        )

    def attach(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        spread_by: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join :meth:`titles` or :meth:`genre_sets` to a DataFrame that may be skewed on ``movie_id``."""
        return lookup_join(df, lookup_df, "movie_id", spread_by, *self._extent, how)

    def titles(self) -> DataFrame:
        """Return ``movie_id, title``, with null titles if the table has no title column."""
        title = (
            F.col("title")
            if "title" in self.movies.columns
            else F.lit(None).cast("string")
        )
        return self.movies.select("movie_id", title.alias("title"))

    def genre_sets(self) -> DataFrame:
        """Return each ``movie_id`` with its ``genres`` as an array of trimmed strings."""
        require_columns(self.movies.columns, ["genres"], "the movie table")
        return self.movies.select(
            "movie_id", genre_set(F.col("genres")).alias("genres")
        )


def require_rated_movie(ratings: DataFrame, catalog: Catalog) -> None:
    """Raise :class:`DataCheckError` if no ``movie_id`` in ``ratings`` is in the catalogue."""
    if (
        ratings.select("movie_id")
        .distinct()
        .join(catalog.ids(), "movie_id", "left_semi")
        .isEmpty()
    ):
        raise DataCheckError("no rating refers to a movie of the catalogue")


def interaction_matrix(ratings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the ratings of catalogue movies as a sparse matrix with contiguous, zero-based user and movie indices.

    Indices follow the lexicographic order of the ids. Every catalogue movie gets an index, even if unrated.
    """
    catalog_ratings = materialize(catalog.restrict(ratings), "catalog-ratings")
    require_rated_movie(catalog_ratings.limit(1), catalog)

    def assign_indices(ids: DataFrame, entity: str) -> DataFrame:
        return with_global_row_number(
            ids, [F.col(f"{entity}_id").cast("string")], f"{entity}_index", start=0
        )

    users, movies = run_concurrently(
        catalog_ratings.sparkSession,
        lambda: assign_indices(catalog_ratings.select("user_id").distinct(), "user"),
        lambda: assign_indices(catalog.ids(), "movie"),
    )
    return (
        lookup_join(catalog_ratings, movies, "movie_id", ["user_id"], catalog.size)
        .join(users, "user_id")
        .select(
            *USER_MOVIE_KEYS,
            "user_index",
            "movie_index",
            F.col("rating").alias("weight"),
        )
    )
