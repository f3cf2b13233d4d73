"""Non-personalized movie and genre scores based on Bayesian-smoothed ratings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import min_max_scale
from matinee.operators.catalog import Catalog
from matinee.sources.scratch import materialize
from matinee.validation import require_positive, require_fraction


@dataclass(frozen=True)
class BlendSettings:
    """Settings for scoring movies for users without a rating history.

    Attributes:
        movie_weight: The weight of a movie's own Bayesian score.
        genre_weight: The weight of its genre trend score.
        prior_quantile: The quantile of per-movie rating counts used as the prior's pseudo-count.
    """

    movie_weight: float = 0.8
    genre_weight: float = 0.2
    prior_quantile: float = 0.6

    def __post_init__(self) -> None:
        require_fraction(**vars(self))
        require_positive(sum_of_weights=self.movie_weight + self.genre_weight)


@dataclass(frozen=True)
class Prior:
    """The prior mean rating and its pseudo-count, used for Bayesian smoothing."""

    mean: float
    count: float

    @classmethod
    def of(
        cls, movie_totals: DataFrame, settings: BlendSettings = BlendSettings()
    ) -> "Prior":
        """Estimate the prior from per-movie ``rating_count, rating_sum``. Both fields are 0 without ratings.

        The exact quantile is cheap: it keeps one counter per distinct count, and n ratings produce fewer than
        sqrt(2n) distinct counts.
        """
        mean, count = movie_totals.agg(
            F.sum("rating_sum") / F.sum("rating_count"),
            F.percentile("rating_count", settings.prior_quantile),
        ).first()
        return cls(mean or 0.0, count or 0.0)

    def smooth(self, totals: DataFrame) -> DataFrame:
        """Add ``rating_mean`` and ``bayesian_score`` to rows with ``rating_count, rating_sum``."""
        count = F.col("rating_count")
        total = F.col("rating_sum")
        score = self.mean + (total - count * self.mean) / (count + self.count)
        return totals.withColumns(
            {"rating_mean": total / count, "bayesian_score": score}
        )


def genre_scores(movie_totals: DataFrame, catalog: Catalog, prior: Prior) -> DataFrame:
    """Compute the smoothed rating of every rated ``genre``. A rating counts once for each genre of its movie."""
    movie_genres = (
        catalog.genre_sets()
        .join(movie_totals, "movie_id")
        .withColumn("genre", F.explode("genres"))
    )
    genre_totals = movie_genres.groupBy("genre").agg(
        *[F.sum(name).alias(name) for name in ("rating_count", "rating_sum")]
    )
    return prior.smooth(genre_totals)


def blended_scores(
    movie_totals: DataFrame, catalog: Catalog, settings: BlendSettings = BlendSettings()
) -> DataFrame:
    """Return every catalogue movie with its ``genres``, ``rating_count`` and three scores.

    ``genre_trend_score`` is the mean score of the movie's genres, and ``combined_score`` blends it with
    the movie's own ``bayesian_score`` after scaling both to 0..1. Unrated movies and genres default to the
    prior mean. The result is empty if there are no ratings at all.
    """
    prior = Prior.of(movie_totals, settings)
    scored_genres = genre_scores(movie_totals, catalog, prior).select(
        "genre", "bayesian_score"
    )
    genre_trend = F.avg(F.coalesce("bayesian_score", F.lit(prior.mean))).alias(
        "genre_trend_score"
    )
    unscaled = (
        catalog.genre_sets()
        .filter(F.lit(prior.count > 0))
        .withColumn("genre", F.explode_outer("genres"))
        .join(scored_genres, "genre", "left")
        .groupBy("movie_id", "genres")
        .agg(genre_trend)
        .join(prior.smooth(movie_totals), "movie_id", "left")
        .select(
            "movie_id", "genres", "rating_count", "bayesian_score", "genre_trend_score"
        )
        .fillna({"rating_count": 0, "bayesian_score": prior.mean})
    )
    unscaled = materialize(unscaled, "movie-scores")

    weights = {
        "bayesian_score": settings.movie_weight,
        "genre_trend_score": settings.genre_weight,
    }
    score_bounds = unscaled.agg(
        *[F.array(F.min(name), F.max(name)).alias(name) for name in weights]
    ).first()
    weighted_scores = [
        weight
        * min_max_scale(
            F.col(name),
            *(F.lit(bound or 0.0) for bound in score_bounds[name]),
            constant=1.0
        )
        for name, weight in weights.items()
    ]
    return unscaled.withColumn(
        "combined_score",
        (weighted_scores[0] + weighted_scores[1]) / sum(weights.values()),
    )
