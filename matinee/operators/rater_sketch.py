"""Item similarity from a bottom-k sketch of each movie's raters (Cohen and Kaplan, 2007).

Each user is hashed to a uniform value, and a movie's sketch holds the k raters with the smallest hashes. A
co-rating is aggregated only if its user is in the sketch of at least one of the two movies. This gives a uniform
sample of the pair's co-raters, or all of them if either movie has at most k raters. The cost per movie therefore
depends on k rather than on its popularity.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import deterministic_uniform
from matinee.operators.ordering import top_per_group
from matinee.operators.ratings import RatingSet
from matinee.operators.similarity import MOVIE_PAIR_KEYS, item_similarity_for_subset
from matinee.operators.skew import lookup_join
from matinee.sources.scratch import materialize
from matinee.validation import require_at_least

SKETCH_SIZE = 512
# This sample size estimates the co-rater count to within about 7% and the 'msd' similarity to within about 0.025.
MIN_SAMPLE_SIZE = 200

_GROWTH_FACTOR = 8


def estimate_item_similarity(
    ratings: RatingSet,
    measures: Sequence[str],
    min_co_raters: int,
    sketch_size: int = SKETCH_SIZE,
    min_sample: int | None = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Estimate :func:`item_similarity` for pairs with at least ``min_co_raters``, reporting each ``sample`` size.

    No single k suits all pairs, because two popular movies may share few raters. Movies in pairs whose sample is
    partial and smaller than ``min_sample`` are re-sketched among themselves with eight times the k, until no such
    pair remains. ``min_sample=None`` runs a single pass, so undersampled pairs may be imprecise or missing.
    """
    require_at_least(1, sketch_size=sketch_size, min_sample=min_sample)
    pending_movies = ratings.movies.filter(F.col("rating_count") >= min_co_raters)
    resolved_dfs = []
    while True:
        thresholds = materialize(
            _sketch_thresholds(ratings, pending_movies, sketch_size), "sketch-cuts"
        )
        pairs = _sampled_pairs(ratings, pending_movies, thresholds, measures)
        sketched_count = thresholds.count()
        if min_sample is None or sketched_count < 2:
            break
        pairs = materialize(pairs, "sampled-pairs")
        well_sampled = pairs.filter(
            (F.col("share") < 1) & (F.col("sample") >= min_sample)
        )
        pair_counts = (
            well_sampled.select(F.explode(F.array(MOVIE_PAIR_KEYS)).alias("movie_id"))
            .groupBy("movie_id")
            .count()
        )
        resolved_movies = pair_counts.filter(F.col("count") == sketched_count - 1)
        pending_movies = materialize(
            thresholds.drop("cut").join(resolved_movies, "movie_id", "left_anti"),
            "unsettled-movies",
        )
        if pending_movies.isEmpty():
            break
        flagged = _join_both_movies(
            pairs,
            pending_movies.select("movie_id", F.lit(True)),
            "again",
            ratings.movie_count,
        )
        resolved_dfs.append(
            flagged.filter("again_a IS NULL OR again_b IS NULL").select(pairs.columns)
        )
        sketch_size *= _GROWTH_FACTOR

    co_raters = (
        F.round(F.col("sample") / F.col("share")).cast("bigint").alias("co_raters")
    )
    estimates = reduce(DataFrame.union, [*resolved_dfs, pairs]).select(
        *MOVIE_PAIR_KEYS, co_raters, *measures, "sample"
    )
    return estimates.filter(F.col("co_raters") >= min_co_raters)


def _with_user_hash(ratings: RatingSet, movies: DataFrame) -> DataFrame:
    movie_ratings = lookup_join(
        ratings.rows,
        movies,
        "movie_id",
        ["user_id"],
        ratings.movie_count,
        how="left_semi",
    )
    return movie_ratings.withColumn(
        "number", deterministic_uniform(0, "rater sketch", "user_id")
    )


def _sketch_thresholds(ratings: RatingSet, movies: DataFrame, size: int) -> DataFrame:
    """Return movies with more than ``size`` raters, with ``cut``: the smallest user hash excluded from the sketch."""
    popular_movies = movies.filter(F.col("rating_count") > size)
    hashes = _with_user_hash(ratings, popular_movies).selectExpr(
        "movie_id", "number AS cut"
    )
    smallest_hashes = top_per_group(hashes, ["movie_id"], ["cut"], size + 1, "place")
    return (
        smallest_hashes.filter(F.col("place") > size)
        .drop("place")
        .join(popular_movies, "movie_id")
    )


def _sampled_pairs(
    ratings: RatingSet,
    movies: DataFrame,
    thresholds: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """Compute the measures for pairs of ``movies``, with the ``sample`` size and user sampling fraction ``share``."""
    hashed = _with_user_hash(ratings, movies)
    hashed = lookup_join(
        hashed, thresholds, "movie_id", ["user_id"], ratings.movie_count, 4, "left"
    )
    pairs = item_similarity_for_subset(
        hashed.withColumn("is_passive", F.col("number") >= F.col("cut")),
        ratings,
        measures,
    )
    sampling_fraction = F.expr(
        "greatest(coalesce(cut_a, 1), coalesce(cut_b, 1))"
    ).alias("share")
    pairs = _join_both_movies(
        pairs, thresholds.select("movie_id", "cut"), "cut", ratings.movie_count
    )
    return pairs.select(
        *MOVIE_PAIR_KEYS,
        F.col("co_raters").alias("sample"),
        *measures,
        sampling_fraction,
    )


def _join_both_movies(
    pairs: DataFrame, movie_values: DataFrame, column_prefix: str, size: int
) -> DataFrame:
    for side in "ab":
        lookup = movie_values.toDF(f"movie_{side}", f"{column_prefix}_{side}")
        pairs = lookup_join(
            pairs, lookup, f"movie_{side}", MOVIE_PAIR_KEYS, size, how="left"
        )
    return pairs
