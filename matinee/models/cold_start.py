"""Fallback recommendations for users with too little history for a personalised model.

Requests are never cross-joined with the catalogue. Movies are sorted once into buckets (``lane``) whose internal
order is the same for every request. A top-n list that excludes s movies can only draw on the first n + s
positions of a bucket, so the ranker fetches those with an equi-join, filters out the exclusions, and ranks
the few remaining candidates.

Requests that differ only in ``top_n`` are deduplicated into one *case* and computed once. New users who have
rated the same few movies, or none, share a case, as do repeated requests from one highly active user.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.functions.numeric import score_sort_key, min_max_scale
from matinee.functions.text import to_lowercase_set
from matinee.models.genre_postings import GenrePostings
from matinee.models.popularity import BlendSettings, blended_scores
from matinee.operators.catalog import Catalog
from matinee.operators.lists import rank_into_lists
from matinee.operators.ordering import with_global_row_number, top_per_group
from matinee.operators.ratings import USER_MOVIE_KEYS, RatingSet
from matinee.operators.skew import lookup_join, with_salt, salted_join, used_salts_agg
from matinee.session import (
    run_concurrently,
    disable_broadcast,
    repartition_across_cores,
)
from matinee.sources.scratch import materialize, job_cached_property
from matinee.validation import require_choice

BLENDED_STRATEGY = "blended"
COVERAGE_STRATEGY = "popular_genre_coverage"
STRATEGIES = (BLENDED_STRATEGY, COVERAGE_STRATEGY)

# Weight of the request's genre preferences in the blended score.
PREFERENCE_WEIGHT = 0.1
NUM_FAVOURITE_GENRES = 3

# Sentinel keys for the two non-genre buckets. They cannot collide with a genre, which never contains the separator.
_ALL_MOVIES_KEY = "|all"
_NO_GENRE_KEY = "|none"


def favourite_genres(
    ratings: DataFrame, catalog: Catalog, limit: int = NUM_FAVOURITE_GENRES
) -> DataFrame:
    """Return ``user_id, genre_rank, genre, movie_count`` for each user's most frequently rated genres."""
    counts = (
        catalog.attach(ratings, catalog.genre_sets(), ["user_id"], "inner")
        .select("user_id", F.explode("genres").alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("movie_count"))
    )
    ranked = top_per_group(
        counts, ["user_id"], [F.desc("movie_count"), "genre"], limit, "genre_rank"
    )
    return ranked.select("user_id", "genre_rank", "genre", "movie_count")


class _GenreGroups(NamedTuple):
    """Movies grouped by genre set, so that preferences are matched against groups rather than individual movies.

    Attributes:
        table: ``genre_keys`` and the group id ``shelf``, assigned in order of each group's top-ranked movie.
        postings: Inverted index from each genre to its groups.
    """

    table: DataFrame
    postings: GenrePostings


class ColdStartRanker:
    """Ranks the catalogue without a personalised model, using one of two strategies.

    'blended' orders by combined score, boosted toward the request's preferred genres.
    'popular_genre_coverage' orders by rating count, but first lists the movies that cover a new genre.
    """

    def __init__(
        self,
        ratings: RatingSet,
        catalog: Catalog,
        settings: BlendSettings = BlendSettings(),
    ) -> None:
        self.ratings = ratings
        self.catalog = catalog
        self.settings = settings

    @job_cached_property
    def scores(self) -> DataFrame:
        """Every catalogue movie with its :func:`blended_scores`."""
        return blended_scores(self.ratings.movies, self.catalog, self.settings)

    @job_cached_property
    def ranking(self) -> DataFrame:
        """The scored movies with their ``overall`` blended rank, before any preference boost."""
        return with_global_row_number(
            self.scores, _blended_order("combined_score"), "overall"
        )

    @job_cached_property
    def _shelves(self) -> _GenreGroups:
        groups = self.ranking.groupBy(_genre_keys("genres").alias("genre_keys")).agg(
            F.min("overall").alias("best")
        )
        groups = with_global_row_number(groups, ["best"], "shelf").drop("best")
        (size,) = groups.selectExpr("coalesce(sum(size(genre_keys) + 1), 0)").first()
        return _GenreGroups(groups, GenrePostings(groups, size))

    def movies_for(self, strategy: str) -> DataFrame:
        """Return the scored movies used by ``strategy``, computing them on the first call."""
        require_choice("strategy", strategy, STRATEGIES)
        return self.ranking if strategy == BLENDED_STRATEGY else self.scores

    def recommend(self, requests: DataFrame, strategy: str) -> DataFrame:
        """Return ``request_id, movie_ids, scores`` for every request with at least one candidate.

        Requests have a ``request_id`` of any type, ``user_id`` and ``top_n``. Results exclude movies that the
        user has rated and those in the optional ``offered`` array. The optional ``preferences`` column is
        a sorted set of lowercase genres.
        """
        require_choice("strategy", strategy, STRATEGIES)
        use_boost = strategy == BLENDED_STRATEGY and "preferences" in requests.columns
        if strategy == COVERAGE_STRATEGY:
            requests, rank_fn = requests.drop("preferences"), self._cover_genres
        else:
            rank_fn = self._blend_with_boost if use_boost else self._blend
        (requests, cases), _ = run_concurrently(
            self.ratings.spark,
            lambda: self._into_cases(requests),
            lambda: self._shelves if use_boost else self.movies_for(strategy),
        )
        recommendations = rank_fn(cases.select("case_id", "top_n", "depth", "case.*"))
        recommendations = recommendations.join(cases.drop("top_n", "depth"), "case_id")
        return salted_join(
            requests, recommendations, ["case"], ["request_id"], salts="case_salts"
        ).selectExpr(
            "request_id",
            "slice(movie_ids, 1, top_n) AS movie_ids",
            "slice(scores, 1, top_n) AS scores",
        )

    def for_new_user(self, strategy: str, top_n: int) -> DataFrame:
        """Return the default recommendations for a user with no ratings or preferences."""
        request = self.ratings.spark.sql(
            "SELECT 0 AS request_id, bigint(NULL) AS user_id"
        )
        return self.recommend(request.withColumn("top_n", F.lit(top_n)), strategy).drop(
            "request_id"
        )

    def _into_cases(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize the requests with their ``case`` deduplication key, and the distinct cases.

        The key holds every input that determines the result except ``top_n``. A history of up to two movies is
        inlined into ``offered`` in place of the user id. Most requests share a few cases, so they are salted
        to avoid skew.
        """
        min_max_ids = F.array(F.min("movie_id"), F.max("movie_id")).alias("ends")
        histories = (
            self.ratings.of_users(requests)
            .groupBy("user_id")
            .agg(F.count("*").alias("rated"), min_max_ids)
        )
        excluded_ids = (
            F.col("offered")
            if "offered" in requests.columns
            else F.array().cast("array<bigint>")
        )
        excluded_ids = F.when(
            F.col("rated") <= 2, F.array_union(excluded_ids, "ends")
        ).otherwise(excluded_ids)
        case_key = F.struct(
            F.expr("if(rated > 2, user_id, NULL)").alias("user_id"),
            excluded_ids.alias("offered"),
            (F.expr("if(rated > 2, rated, 0)") + F.size(excluded_ids)).alias(
                "excluded"
            ),
            *{"preferences"}.intersection(requests.columns),
        )
        requests = requests.filter("top_n > 0").join(histories, "user_id", "left")
        requests = with_salt(
            requests.select("request_id", "top_n", case_key.alias("case")),
            ["request_id"],
        )
        requests = materialize(requests, "fallback-requests")

        depth = F.least(
            F.col("case.excluded") + F.max("top_n"), F.lit(max(self.catalog.size, 1))
        )
        salts = used_salts_agg().alias("case_salts")
        cases = requests.groupBy("case").agg(
            F.max("top_n").alias("top_n"), depth.alias("depth"), salts
        )
        return requests, materialize(
            cases.withColumn("case_id", F.monotonically_increasing_id()),
            "fallback-cases",
        )

    def _cover_genres(self, cases: DataFrame) -> DataFrame:
        """Rank by greedy genre coverage in popularity order, computed without iteration.

        Skipped movies cover no new genre, so a movie is picked if and only if it is the first candidate in one
        of its genres, or has no genre.
        """
        order = [F.desc("score"), score_sort_key("bayesian_score").desc(), "movie_id"]
        genres = F.when(F.size("genres") > 0, F.col("genres")).otherwise(
            F.lit([_NO_GENRE_KEY])
        )
        buckets = self.scores.select(
            F.explode(F.array_append(genres, _ALL_MOVIES_KEY)).alias("lane"),
            "movie_id",
            F.col("rating_count").cast("double").alias("score"),
            "bayesian_score",
        )
        (depth,), (n_rows, max_key_bytes) = run_concurrently(
            self.ratings.spark,
            cases.selectExpr("coalesce(max(depth), 1)").first,
            buckets.selectExpr(
                "count(*)", "coalesce(max(octet_length(lane)), 0)"
            ).first,
        )
        buckets = top_per_group(buckets, ["lane"], order, depth, "position")

        bucket = F.col("lane")
        # The most popular candidate is always picked, so top_n = 1 only needs the all-movies bucket.
        is_eligible = (F.col("top_n") > 1) & (
            (bucket == _NO_GENRE_KEY) | F.expr("position <= excluded + 1")
        )
        entries = lookup_join(
            _explode_positions(cases),
            buckets,
            "position",
            ["case_id"],
            n_rows,
            6 + max_key_bytes // 8,
        )
        entries = entries.filter((bucket == _ALL_MOVIES_KEY) | is_eligible)
        is_first_in_bucket = (
            F.row_number().over(
                Window.partitionBy("case_id", "lane").orderBy("position")
            )
            == 1
        )
        candidates = (
            self._not_excluded(entries, cases)
            .withColumn("picked", is_first_in_bucket | (bucket == _NO_GENRE_KEY))
            .filter(F.col("picked") | (bucket == _ALL_MOVIES_KEY))
            .groupBy("case_id", "top_n", "movie_id", "score", "bayesian_score")
            .agg(F.max("picked").alias("picked"))
        )
        return rank_into_lists(candidates, ["case_id"], [F.desc("picked"), *order])

    def _blend(self, cases: DataFrame) -> DataFrame:
        """Rank by blended score without preferences, using the overall ranking as the only bucket."""
        ranked_movies = self.ranking.selectExpr(
            "overall AS position", "movie_id", "combined_score AS score"
        )
        entries = lookup_join(
            _explode_positions(cases),
            ranked_movies,
            "position",
            ["case_id"],
            self.catalog.size,
            3,
        )
        return rank_into_lists(
            self._not_excluded(entries, cases), ["case_id"], ["position"]
        )

    def _blend_with_boost(self, cases: DataFrame) -> DataFrame:
        """Rank by blended score, boosted by the overlap with the preferred genres.

        Movies with equal overlap get the same boost, so each overlap value is a bucket. Every bucket with any
        candidate has one within ``depth``, so the minimum and maximum overlap of the fetched entries equal
        those of all candidates.
        """
        preference_sets, (depth,) = run_concurrently(
            self.ratings.spark,
            lambda: self._tastes(cases),
            cases.selectExpr("coalesce(max(depth), 1)").first,
        )
        buckets = self._movie_lanes(self._shelf_lanes(preference_sets), depth)
        cases = cases.join(
            preference_sets.select("preferences", "taste"), "preferences"
        )
        cases = cases.withColumn("has_preferences", F.size("preferences") > 0)
        entries = _explode_positions(cases).join(
            disable_broadcast(buckets), ["taste", "position"]
        )
        entries = lookup_join(
            entries,
            self.ranking.drop("genres"),
            "overall",
            ["case_id"],
            self.catalog.size,
            6,
        )
        candidates = self._not_excluded(entries, cases)

        window = Window.partitionBy("case_id")
        overlap = F.col("overlap")
        base_score = F.col("combined_score")
        boost = min_max_scale(
            overlap,
            F.min(overlap).over(window),
            F.max(overlap).over(window),
            constant=1.0,
        )
        boosted_score = (1 - PREFERENCE_WEIGHT) * base_score + PREFERENCE_WEIGHT * boost
        scored = candidates.withColumn(
            "score",
            F.when(F.col("has_preferences"), boosted_score).otherwise(base_score),
        )
        return rank_into_lists(scored, ["case_id"], _blended_order("score"))

    def _shelf_lanes(self, preference_sets: DataFrame) -> DataFrame:
        """Rank genre groups per preference set (``taste``) and ``overlap``, the number of genres they share."""
        preference_sets = preference_sets.groupBy("taste", "genres").agg(
            F.max("depth").cast("int").alias("length")
        )
        return _rank_within_buckets(
            repartition_across_cores(
                self._shelves.postings.leading_shelves(preference_sets), "taste"
            ),
            "shelf",
        )

    def _movie_lanes(self, ranked_groups: DataFrame, depth: int) -> DataFrame:
        """Expand the ranked genre groups in each bucket into ranked movies.

        Every earlier group in a bucket has a higher-ranked movie, so each later group needs to supply one fewer.
        """
        movies = self.ranking.select(
            "overall", _genre_keys("genres").alias("genre_keys")
        )
        movies_by_group = (
            top_per_group(movies, ["genre_keys"], ["overall"], depth, "place")
            .groupBy("genre_keys")
            .agg(F.sort_array(F.collect_list("overall")).alias("stock"))
            .join(self._shelves.table, "genre_keys")
            .select("shelf", "stock")
        )
        entries = lookup_join(
            ranked_groups, movies_by_group, "shelf", ["taste"], self.catalog.size
        )
        entries = entries.selectExpr(
            "taste",
            "length",
            "overlap",
            "explode(slice(stock, 1, length - position + 1))",
        )
        return _rank_within_buckets(
            entries.toDF("taste", "length", "overlap", "overall"), "overall"
        ).drop("length")

    def _tastes(self, cases: DataFrame) -> DataFrame:
        """Return the distinct ``preferences``, their ``genres`` found in the catalogue, and a ``taste`` hash of those.

        Cases with the same hash share their buckets, regardless of any unknown genres they also list.
        """
        catalog_genres = self._shelves.table.select(
            F.explode("genre_keys").alias("stocked")
        ).distinct()
        matched_genres = F.sort_array(F.collect_list("stocked"))
        preference_sets = (
            cases.groupBy("preferences")
            .agg(F.max("depth").alias("depth"))
            .withColumn("genre", F.explode_outer(_genre_keys("preferences")))
            .join(catalog_genres, F.col("genre") == F.col("stocked"), "left")
            .groupBy("preferences", "depth")
            .agg(
                matched_genres.alias("genres"),
                F.xxhash64(matched_genres).alias("taste"),
            )
        )
        return materialize(preference_sets, "tastes")

    def _not_excluded(self, entries: DataFrame, cases: DataFrame) -> DataFrame:
        """Filter out movies that were already offered or rated, and repartition by case."""
        entries = entries.filter(~F.array_contains("offered", F.col("movie_id")))
        return repartition_across_cores(
            entries.join(self.ratings.of_users(cases), USER_MOVIE_KEYS, "left_anti"),
            "case_id",
        )


def _explode_positions(cases: DataFrame) -> DataFrame:
    return repartition_across_cores(cases, "case_id").withColumn(
        "position", F.explode(F.sequence(F.lit(1), "depth"))
    )


def _genre_keys(genres_col: str) -> Column:
    """Hash an array of genre names into fixed-size, case-insensitive keys."""
    return F.transform(
        to_lowercase_set(F.col(genres_col)), lambda name: F.xxhash64(name)
    )


def _blended_order(score_col: str) -> list[Column | str]:
    return [
        score_sort_key(score_col).desc(),
        score_sort_key("bayesian_score").desc(),
        F.desc("rating_count"),
        "movie_id",
    ]


def _rank_within_buckets(df: DataFrame, order_col: str) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy("taste", "overlap").orderBy(order_col)
    )
    return df.withColumn("position", position).filter("position <= length")
