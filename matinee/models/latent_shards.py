"""Per-user shard pruning for large latent factor models, using ball bounds (Ram and Gray, 2012).

Movies are sharded in descending order of their score for the mean user (``appeal``). Any other user's score is
that value plus the dot product of the movie's factors with the user's deviation from the mean (``drift``). Each
shard's factors lie in a bounding ball, so by the Cauchy-Schwarz inequality its scores are at most

    max(appeal) + drift . centre + |drift| * radius

The shard is skipped for users whose top-N threshold already exceeds this bound.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import COMPARISON_SCALE, dot
from matinee.operators.ordering import with_global_row_number
from matinee.operators.skew import lookup_join
from matinee.sources.scratch import materialize

_SHARD_KEYS = ["variant", "shard"]


@dataclass(frozen=True)
class AppealMap:
    """Movie-to-shard assignments and per-shard score bounds for each variant.

    Attributes:
        movies: ``variant, shard, movie_id, bias, factors``.
        balls: One row per ``variant``, with ``mean_user`` and a ``balls`` array of ``shard, appeal, centre, radius``.
        movie_count: Number of movies per variant.
        widths: Vector dimension of each variant.
    """

    movies: DataFrame
    balls: DataFrame
    movie_count: int
    widths: Sequence[int]

    @classmethod
    def of(
        cls,
        users: DataFrame,
        movies: DataFrame,
        movie_count: int,
        widths: Sequence[int],
        shard_count: int,
    ) -> "AppealMap":
        """Split each variant's movies into equal-sized shards. ``shard_count`` must not exceed ``movie_count``."""
        variant_count = len(widths)
        max_width = max(widths)
        mean_users = materialize(
            users.groupBy("variant").agg(_mean_factors(max_width).alias("mean_user")),
            "mean-users",
        )
        mean_user_score = (F.col("bias") + dot("factors", "mean_user")).alias("appeal")
        scored = lookup_join(
            movies, mean_users, "variant", ["movie_id"], variant_count, max_width + 1
        )
        scored = scored.select(
            "variant", "movie_id", "bias", "factors", mean_user_score
        )
        ranked = with_global_row_number(
            scored, ["variant", F.desc("appeal"), "movie_id"], "place", start=0
        )
        sharded = ranked.withColumn(
            "shard",
            F.expr(f"int(place % {movie_count} * {shard_count} DIV {movie_count})"),
        )

        centroids = sharded.groupBy(_SHARD_KEYS).agg(
            F.max("appeal").alias("appeal"), _mean_factors(max_width).alias("centre")
        )
        centroids = materialize(centroids, "shard-centres")
        with_centroids = lookup_join(
            sharded,
            centroids.drop("appeal"),
            _SHARD_KEYS,
            ["movie_id"],
            variant_count * shard_count,
            max_width + 2,
        )
        radii = with_centroids.groupBy(_SHARD_KEYS).agg(
            F.max(_l2_norm(_subtract_vectors("factors", "centre"))).alias("radius")
        )
        ball = F.struct("shard", "appeal", "centre", "radius")
        balls = (
            centroids.join(radii, _SHARD_KEYS)
            .groupBy("variant")
            .agg(F.collect_list(ball).alias("balls"))
        )
        balls = materialize(balls.join(mean_users, "variant"), "shard-balls")
        return cls(
            sharded.select(*_SHARD_KEYS, "movie_id", "bias", "factors"),
            balls,
            movie_count,
            widths,
        )

    def visits(self, users: DataFrame, wave: Sequence[int]) -> DataFrame:
        """Return one row per user and ``shard`` in the wave whose score bound meets the user's threshold.

        ``users`` has ``variant, user_id, factors, bar``. ``bar`` is the threshold on movie bias plus factor dot product.
        """

        def may_meet_threshold(ball: Column) -> Column:
            terms = [
                ball["appeal"],
                dot("drift", ball["centre"]),
                F.col("drift_length") * ball["radius"],
            ]
            rounding_margin = sum(map(F.abs, terms), F.lit(1.0)) / COMPARISON_SCALE
            return sum(terms, rounding_margin) >= F.col("bar")

        wave_balls = self.balls.withColumn(
            "balls",
            F.filter("balls", lambda ball: ball["shard"].between(wave[0], wave[-1])),
        )
        values_per_row = (len(wave) + 1) * (max(self.widths) + 3)
        return (
            lookup_join(
                users,
                wave_balls,
                "variant",
                ["user_id"],
                len(self.widths),
                values_per_row,
            )
            .withColumn("drift", _subtract_vectors("factors", "mean_user"))
            .withColumn("drift_length", _l2_norm(F.col("drift")))
            .select(
                *users.columns,
                F.explode(F.filter("balls", may_meet_threshold)["shard"]).alias(
                    "shard"
                ),
            )
        )

    def located(self, pairs: DataFrame, wave: Sequence[int]) -> DataFrame:
        """Join each user-movie pair to every ``variant`` and ``shard`` in the wave that contains its movie."""
        shard_lookup = self.movies.filter(
            F.col("shard").between(wave[0], wave[-1])
        ).select(*_SHARD_KEYS, "movie_id")
        return lookup_join(
            pairs, shard_lookup, "movie_id", ["user_id"], shard_lookup.count(), 3
        )


def _mean_factors(max_width: int) -> Column:
    """Aggregate equal-length factor vectors of at most ``max_width`` elements into their element-wise mean."""
    means = [F.avg(F.get("factors", index)) for index in range(max_width)]
    return F.array_compact(F.array(*means).cast("array<double>"))


def _subtract_vectors(left: str, right: str) -> Column:
    return F.zip_with(left, right, lambda x, y: x - y)


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
