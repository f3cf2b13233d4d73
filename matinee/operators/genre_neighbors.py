"""Exact nearest-neighbour search by genre that avoids comparing all movies that share a genre.

Movies with the same genres form a *profile* and have the same neighbours, so the search runs once per
profile. Cosine similarity depends only on the number of shared genres and the two genre counts, and ties
are broken by lowest id. Among the movies that contain a given genre subset and have a given genre count,
only those with the lowest ids can therefore be neighbours via that subset. An inverted index stores these
candidates for every subset, and each profile looks up its own subsets in it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import score_sort_key
from matinee.functions.text import genre_pieces
from matinee.operators.ordering import top_per_group
from matinee.operators.profile_search import find_nearest_movies
from matinee.operators.skew import lookup_join
from matinee.session import disable_broadcast, repartition_across_cores
from matinee.sources.scratch import materialize
from matinee.validation import require_at_least

# Profiles with more genres ("wide" profiles) have too many subsets to index; they use a top-k join instead.
MAX_INDEXED_GENRES = 8


def nearest_by_genre(movies: DataFrame, limit: int = 10) -> DataFrame:
    """Return each movie's most similar other movies as ``movie_id, list_rank, other_movie_id, similarity``."""
    require_at_least(1, limit=limit)
    # Fetch one extra neighbour because a movie may match itself.
    depth = limit + 1
    profile_key = F.array_join(F.sort_array(genre_pieces(F.col("genres"))), "|")
    movie_profiles = movies.select("movie_id", profile_key.alias("profile")).filter(
        F.col("profile") != ""
    )
    movie_profiles = materialize(movie_profiles, "genre-profiles")
    lowest_id_movies = top_per_group(
        movie_profiles, ["profile"], ["movie_id"], depth, "place"
    )
    lowest_id_movies = materialize(
        lowest_id_movies.withColumn("size", F.size(_profile_genres())),
        "profile-leaders",
    )

    profiles = lowest_id_movies.filter("place = 1").select("profile", "size")
    candidates = lowest_id_movies.selectExpr(
        "profile", "size AS other_size", "movie_id AS other_movie_id"
    )
    profile_count, max_genre_count, key_size_words, index_bytes = profiles.selectExpr(
        "count(*)",
        "coalesce(max(size), 0)",
        "coalesce(max(octet_length(profile)), 0) DIV 8",
        f"sum(octet_length(profile) + 8 * ({depth} + 5 * size))",
    ).first()
    matches = _match_by_subset(
        repartition_across_cores(profiles, "profile"), candidates, depth
    )
    if max_genre_count > MAX_INDEXED_GENRES:
        matches = materialize(
            _top_matches(matches, depth).drop("place"), "narrow-matches"
        )
        matches = matches.union(
            _match_wide_profiles(profiles, candidates, index_bytes, matches, depth)
        )

    profile_neighbors = (
        _top_matches(matches, depth)
        .groupBy("profile")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "other_movie_id", "similarity"))
            ).alias("nearest")
        )
    )
    neighbors = F.slice(
        F.filter(
            "nearest", lambda neighbor: neighbor.other_movie_id != F.col("movie_id")
        ),
        1,
        limit,
    )
    return (
        lookup_join(
            movie_profiles,
            profile_neighbors,
            "profile",
            ["movie_id"],
            profile_count,
            5 * depth + key_size_words,
        )
        .select("movie_id", F.posexplode(neighbors).alias("index", "near"))
        .selectExpr(
            "movie_id",
            "index + 1 AS list_rank",
            "near.other_movie_id",
            "near.similarity",
        )
    )


def _match_by_subset(
    profiles: DataFrame, candidates: DataFrame, depth: int
) -> DataFrame:
    """Match indexable profiles on genre subsets. Similarity is exact for every candidate that can be a neighbour."""
    subsets = _explode_genre_subsets(
        candidates.filter(F.col("other_size") <= MAX_INDEXED_GENRES)
    ).drop("profile", "mask")
    subset_index = top_per_group(
        subsets, ["subset", "other_size"], ["other_movie_id"], depth, "place"
    )
    return (
        _explode_genre_subsets(profiles.filter(F.col("size") <= MAX_INDEXED_GENRES))
        .join(disable_broadcast(subset_index), "subset")
        .groupBy("profile", "size", "other_movie_id", "other_size")
        .agg(F.max(F.bit_count("mask")).alias("shared"))
        .selectExpr(
            "profile",
            "other_movie_id",
            "shared / sqrt(size * other_size) AS similarity",
        )
    )


def _match_wide_profiles(
    profiles: DataFrame,
    candidates: DataFrame,
    size_bytes: int,
    subset_matches: DataFrame,
    depth: int,
) -> DataFrame:
    """Find matches where either side has too many genres to index; ``subset_matches`` sets the initial threshold."""
    known_similarities = subset_matches.groupBy("profile").agg(
        F.collect_list("similarity").alias("known")
    )
    queries = profiles.join(known_similarities, "profile", "left").selectExpr(
        "profile",
        f"if(size > {MAX_INDEXED_GENRES}, 1, {MAX_INDEXED_GENRES + 1}) AS least_size",
        "coalesce(known, array()) AS known",
        "sqrt(size / least_size) AS most",
    )
    queries = queries.filter(
        (F.size("known") < depth)
        | (score_sort_key("most") >= score_sort_key(F.array_min("known")))
    )
    candidate_profiles = candidates.groupBy("profile").agg(
        F.collect_list("other_movie_id").alias("ids")
    )
    return find_nearest_movies(candidate_profiles, size_bytes, queries, depth)


def _top_matches(matches: DataFrame, depth: int) -> DataFrame:
    return top_per_group(
        matches,
        ["profile"],
        [score_sort_key("similarity").desc(), "other_movie_id"],
        depth,
        "place",
    )


def _explode_genre_subsets(rows: DataFrame) -> DataFrame:
    masks = F.sequence(F.lit(1), F.pow(2.0, F.size(_profile_genres())).cast("int") - 1)
    subset = F.filter(_profile_genres(), lambda _, index: F.getbit("mask", index) == 1)
    return rows.withColumn("mask", F.explode(masks)).withColumn(
        "subset", F.array_join(subset, "|")
    )


def _profile_genres() -> Column:
    return F.split("profile", r"\|")
