"""Bias-only baseline: the matrix-factorisation model without latent factors, fitted to convergence."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.ratings import RatingSet, with_history_size
from matinee.operators.skew import lookup_join
from matinee.session import get_group_row_limit, repartition_across_cores
from matinee.sources.scratch import materialize
from matinee.validation import DataCheckError, require_positive

_USER_PART_KEYS = ["user_id", "part"]


def fit_biases(
    ratings: RatingSet,
    regularization: float = 0.02,
    tolerance: float = 0.001,
    max_iterations: int = 200,
) -> DataFrame:
    """Fit biases and return ``kind, id, rating_count, global_mean, bias``, where ``kind`` is 'user' or 'movie'.

    Alternates between solving for user and movie biases until every movie bias is within ``tolerance`` of its
    optimum given the user biases. Momentum on the movie biases speeds up the slow final convergence on sparse
    data. Ratings are partitioned once, with long user histories salted; after that only biases are shuffled.
    """
    require_positive(regularization=regularization, tolerance=tolerance)
    optimal_bias = F.avg(F.col("rating") - ratings.mean - F.col("bias")) / (
        1 + regularization
    )
    n_salts = F.ceil(F.col("history_size") / get_group_row_limit(ratings.spark))

    def solve_user_biases(df: DataFrame, movies: DataFrame) -> DataFrame:
        joined = lookup_join(
            df,
            movies.select("movie_id", "bias"),
            "movie_id",
            ["user_id"],
            ratings.movie_count,
        )
        return joined.groupBy("user_id").agg(
            F.count("*").alias("history_size"), optimal_bias.alias("bias")
        )

    salted = with_history_size(ratings.rows, ratings.rows).withColumn(
        "part", F.pmod(F.xxhash64("movie_id"), n_salts)
    )
    salted = (
        repartition_across_cores(salted.drop("history_size"), *_USER_PART_KEYS)
        .sortWithinPartitions(_USER_PART_KEYS)
        .persist()
    )
    movies = ratings.movies.selectExpr(
        "movie_id", "rating_count", "0D AS bias", "0D AS previous"
    )
    try:
        for iteration in range(max_iterations):
            users = solve_user_biases(salted, movies).withColumn(
                "part", F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
            movie_updates = (
                salted.join(users, _USER_PART_KEYS)
                .groupBy("movie_id")
                .agg(optimal_bias.alias("best"))
            )
            movies = materialize(movie_updates.join(movies, "movie_id"), "movie-biases")
            if movies.filter(
                F.abs(F.col("best") - F.col("bias")) >= tolerance
            ).isEmpty():
                break
            bias = F.col("best") + _momentum(iteration, regularization) * (
                F.col("best") - F.col("previous")
            )
            movies = movies.select(
                "movie_id",
                "rating_count",
                bias.alias("bias"),
                F.col("best").alias("previous"),
            )
        else:
            raise DataCheckError(
                f"the biases did not converge in {max_iterations} iterations"
            )
    finally:
        salted.unpersist()

    users = solve_user_biases(ratings.rows, movies)
    biases = users.selectExpr(
        "'user' AS kind", "user_id AS id", "history_size AS rating_count", "bias"
    ).union(movies.selectExpr("'movie'", "movie_id", "rating_count", "bias"))
    return biases.select(
        "kind", "id", "rating_count", F.lit(ratings.mean).alias("global_mean"), "bias"
    )


def _momentum(iteration: int, regularization: float) -> float:
    """Return Nesterov momentum, capped at the optimum for the minimum curvature that regularisation guarantees."""
    sqrt_curvature = math.sqrt(1 - (1 + regularization) ** -2)
    return min(iteration / (iteration + 3), (1 - sqrt_curvature) / (1 + sqrt_curvature))
