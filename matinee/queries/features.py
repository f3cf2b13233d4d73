"""Feature engineering queries for the cleaned movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import features
from matinee.operators.catalog import Catalog
from matinee.operators.genre_neighbors import nearest_by_genre
from matinee.queries.inputs import QueryInputs


def genre_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the cleaned movies' genres in sparse form, with one row per nonzero entry."""
    return features.genre_onehot(
        QueryInputs(spark, data_dir).delivered_movies()
    ).select("movie_id", "feature")


def genre_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF genre weights for each cleaned movie."""
    return features.genre_tfidf(QueryInputs(spark, data_dir).delivered_movies()).drop(
        "kind"
    )


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned movies' sparse feature matrix: one-hot indicators, TF-IDF weights and scaled year."""
    return features.item_features(
        QueryInputs(spark, data_dir).delivered_movies(), tfidf=True
    )


def genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trimmed genres of each cleaned movie, as used by the cold-start fallback."""
    movies = Catalog(QueryInputs(spark, data_dir).delivered_movies()).genre_sets()
    return movies.select("movie_id", F.explode("genres").alias("genre"))


def genre_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of each cleaned movie by genre similarity."""
    return nearest_by_genre(QueryInputs(spark, data_dir).delivered_movies())
