"""Movie features in long format: one row ``movie_id, kind, feature, weight`` per non-zero value."""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numeric import array_literal, is_finite, min_max_scale
from matinee.functions.text import genre_pieces, genre_terms, release_year
from matinee.sources.csv import quoted

ONEHOT_PREFIX = "genre_"
TFIDF_PREFIX = "genre_tfidf_"
YEAR_FEATURE = "release_year"


def genre_onehot(movies: DataFrame) -> DataFrame:
    """One-hot encode each movie's genres without normalizing the genre names."""
    genres = movies.select(
        "movie_id", F.explode(genre_pieces(F.col("genres"))).alias("piece")
    )
    return _features(
        genres, "onehot", F.concat(F.lit(ONEHOT_PREFIX), "piece"), F.lit(1.0)
    )


def genre_tfidf(movies: DataFrame) -> DataFrame:
    """Compute smoothed, L2-normalized TF-IDF weights for each movie's genres, so rare genres weigh more."""
    term_counts = (
        movies.select("movie_id", F.explode(genre_terms(F.col("genres"))).alias("term"))
        .groupBy("movie_id", "term")
        .agg(F.count("*").alias("tf"))
    )
    movie_count = movies.agg(F.count("*")).scalar()
    idf = term_counts.groupBy("term").count()
    idf = idf.select(
        "term", (F.log((1 + movie_count) / (1 + F.col("count"))) + 1).alias("idf")
    )

    raw_weight = F.col("tf") * F.col("idf")
    # Sum in term order so that movies with the same genres get bit-identical weights.
    movie_window = Window.partitionBy("movie_id").orderBy("term")
    movie_window = movie_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = raw_weight / F.sqrt(F.sum(raw_weight * raw_weight).over(movie_window))
    return _features(
        term_counts.join(idf, "term"),
        "tfidf",
        F.concat(F.lit(TFIDF_PREFIX), "term"),
        weight,
    )


def scaled_year(movies: DataFrame) -> DataFrame:
    """Min-max scale the release year to 0..1 across all movies, treating a missing year as year 0."""
    year = (
        _parse_finite_number(YEAR_FEATURE)
        if YEAR_FEATURE in movies.columns
        else release_year(F.col("title"))
    )
    years = movies.select("movie_id", F.coalesce(year, F.lit(0.0)).alias("year"))
    bounds = years.agg(
        F.struct(F.min("year").alias("low"), F.max("year").alias("high"))
    ).scalar()
    return _features(
        years,
        "year",
        F.lit(YEAR_FEATURE),
        min_max_scale(F.col("year"), bounds.low, bounds.high, 0.0),
    )


def genre_features(movies: DataFrame, tfidf: bool = False) -> DataFrame:
    """Unpivot existing ``genre_*`` columns, or else derive one-hot and optional TF-IDF features from ``genres``."""
    if "genres" not in movies.columns or any(
        name.startswith(ONEHOT_PREFIX) for name in movies.columns
    ):
        return _unpivot_genre_columns(movies)
    return (
        genre_onehot(movies).union(genre_tfidf(movies))
        if tfidf
        else genre_onehot(movies)
    )


def item_features(movies: DataFrame, tfidf: bool = False) -> DataFrame:
    """Build the hybrid model's item features: genre features and, if available, the scaled release year."""
    genres = genre_features(movies, tfidf)
    return (
        genres.union(scaled_year(movies))
        if {YEAR_FEATURE, "title"} & set(movies.columns)
        else genres
    )


def with_feature_columns(movies: DataFrame, features: DataFrame) -> DataFrame:
    """Add one column per feature and sort by movie id. One-hot columns are 0/1; the others hold a weight or 0.

    Column names are case-insensitive in Spark and most databases. When features differ only in case, the
    most frequent keeps its name and the others get the suffixes ``|2``, ``|3`` and so on, which no
    genre can contain. Only the feature vocabulary, which defines the schema, is collected to the driver.
    """
    vocabulary = features.groupBy("kind", "feature").count().collect()
    name_counts: Counter[str] = Counter()
    column_names = {}
    for kind, feature, _ in sorted(
        vocabulary, key=lambda row: (-row["count"], row.feature, row.kind)
    ):
        name_counts[feature.casefold()] += 1
        occurrence = name_counts[feature.casefold()]
        column_names[f"{kind}:{feature}"] = (
            feature if occurrence == 1 else f"{feature}|{occurrence}"
        )
    feature_keys = sorted(column_names)

    feature_index = F.array_position(
        array_literal(feature_keys, "string"), F.concat_ws(":", "kind", "feature")
    )
    weight_map = F.map_from_entries(
        F.collect_list(F.struct(feature_index, "weight"))
    ).alias("_weights")
    feature_exprs = [
        f"CAST(coalesce(_weights[{feature_index}], 0) AS {'int' if key.startswith('onehot') else 'double'})"
        for feature_index, key in enumerate(feature_keys, start=1)
    ]
    return (
        movies.join(features.groupBy("movie_id").agg(weight_map), "movie_id", "left")
        .orderBy("movie_id")
        .selectExpr(*map(quoted, movies.columns), *feature_exprs)
        .toDF(*movies.columns, *(column_names[key] for key in feature_keys))
    )


def _unpivot_genre_columns(movies: DataFrame) -> DataFrame:
    genre_cols = [name for name in movies.columns if name.startswith(ONEHOT_PREFIX)]
    values = F.expr(
        f"array({', '.join(f'string({quoted(name)})' for name in genre_cols)})"
    ).cast("array<string>")
    value_map = F.map_from_arrays(array_literal(genre_cols, "string"), values)
    unpivoted = movies.select("movie_id", F.explode(value_map).alias("name", "text"))
    kind = F.when(F.col("name").startswith(TFIDF_PREFIX), "tfidf").otherwise("onehot")
    return _features(unpivoted, kind, F.col("name"), _parse_finite_number("text"))


def _parse_finite_number(column_name: str) -> Column:
    value = F.col(quoted(column_name)).try_cast("double")
    return F.when(is_finite(value), value)


def _features(
    df: DataFrame, kind: Column | str, feature: Column, weight: Column
) -> DataFrame:
    features = df.select(
        "movie_id",
        F.lit(kind).alias("kind"),
        feature.alias("feature"),
        weight.alias("weight"),
    )
    return features.filter(F.col("weight") != 0)
