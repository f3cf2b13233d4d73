"""Cleaning rules for raw movies and ratings, whose fields are all unvalidated strings.

A rejected row is attributed to the first rule it fails, so rejected and accepted counts add up to the input count.
"""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import SECONDS_PER_DAY, VALID_RATING_SCALE, utc_date
from matinee.functions.parsing import (
    is_missing,
    parse_id,
    parse_number,
    parse_unix_seconds,
)
from matinee.functions.text import NO_GENRES, strip_release_year, release_year
from matinee.operators.ratings import USER_MOVIE_KEYS, RATING_COLUMNS, latest_rating_agg
from matinee.operators.skew import lookup_join
from matinee.sources.scratch import materialize
from matinee.validation import require_columns, require_positive

MOVIE_COLUMNS = ["movie_id", "title", "genres"]

ACCEPTED = "kept"
MISSING = "missing"
INVALID_MOVIE_ID = "invalid_movie_id"
INVALID_NUMERIC = "invalid_numeric"
INVALID_SCALE = "invalid_scale"
ORPHAN = "orphan"
DUPLICATE = "duplicate"

_PARSERS: dict[str, Callable[[Column], Column]] = {
    "user_id": parse_id,
    "movie_id": parse_id,
    "rating": parse_number,
    "rated_at": parse_unix_seconds,
}


def profile_field_quality(raw: DataFrame) -> DataFrame:
    """Return missing, invalid and valid value counts and the character count for each text column of a raw table."""
    column_profiles = []
    for name in raw.drop("line_no").columns:
        text = F.col(name)
        missing = is_missing(text)
        valid = (
            ~missing & _PARSERS[name](text).isNotNull()
            if name in _PARSERS
            else ~missing
        )
        column_profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(missing).alias("missing_count"),
                (F.count("*") - F.count_if(missing) - F.count_if(valid)).alias(
                    "invalid_count"
                ),
                F.count_if(valid).alias("valid_count"),
                F.coalesce(F.sum(F.when(~missing, F.length(text))), F.lit(0)).alias(
                    "char_count"
                ),
            )
        )
    return raw.agg(F.array(column_profiles).alias("reports")).select(
        F.inline("reports")
    )


def classify_movies(raw: DataFrame) -> DataFrame:
    """Validate and deduplicate raw movies in one pass.

    The result has one row with ``verdict`` 'kept' per valid id, holding the first record for that id, and
    one row per rejection reason for records without a usable id or title. ``rows`` counts the raw rows.
    """
    first_record = F.min(F.struct("line_no", "title", "genres"))
    return (
        _validate_movies(raw)
        .groupBy(
            "verdict",
            F.when(F.col("verdict") == ACCEPTED, F.col("id")).alias("movie_id"),
        )
        .agg(first_record.alias("first"), F.count("*").alias("rows"))
        .select("verdict", "rows", "movie_id", "first.*")
    )


def get_accepted_movies(classified: DataFrame) -> DataFrame:
    """Return movies accepted by :func:`classify_movies`, filling missing genres and adding year and clean title."""
    title, genres = F.col("title"), F.col("genres")
    return classified.filter(F.col("verdict") == ACCEPTED).select(
        "movie_id",
        "title",
        F.when(is_missing(genres), NO_GENRES).otherwise(genres).alias("genres"),
        release_year(title).alias("release_year"),
        strip_release_year(title).alias("title_clean"),
    )


def clean_movies(raw: DataFrame) -> DataFrame:
    """Return cleaned movies deduplicated by id, keeping the first valid record."""
    return get_accepted_movies(classify_movies(raw))


def get_rejected_movies(raw: DataFrame) -> DataFrame:
    """Return ``line_no, movie_id, reason`` for every rejected raw movie row."""
    accepted = (
        classify_movies(raw).filter(F.col("verdict") == ACCEPTED).select("line_no")
    )
    rejected = _validate_movies(raw).join(accepted, "line_no", "left_anti")
    return rejected.select("line_no", "movie_id", _rejection_reason(F.lit(DUPLICATE)))


def classify_ratings(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Validate and deduplicate raw ratings in one pass.

    The result has one row per user and movie with the latest valid rating and ``verdict`` 'kept', or
    'orphan' if the movie is not in ``movies``, and one row per rejection reason for records that fail field
    validation. ``rows`` counts the raw rows. Duplicates are aggregated before the shuffle and before the join.
    """
    is_valid = F.col("verdict") == ACCEPTED
    validated = _validate_ratings(raw).select(
        "verdict",
        *[
            F.when(is_valid, F.col("parsed")[name]).alias(name)
            for name in RATING_COLUMNS
        ]
    )
    deduplicated = validated.groupBy(*USER_MOVIE_KEYS, "verdict").agg(
        latest_rating_agg().alias("newest"), F.count("*").alias("rows")
    )
    verdict = F.when(is_valid & F.col("listed").isNull(), ORPHAN).otherwise(
        F.col("verdict")
    )
    return _with_catalog_flag(
        deduplicated, "movie_id", movies, spread_by="user_id"
    ).select(
        verdict.alias("verdict"),
        "rows",
        *USER_MOVIE_KEYS,
        "newest.rating",
        "newest.rated_at"
    )


def get_accepted_ratings(classified: DataFrame) -> DataFrame:
    """Return the ratings accepted by :func:`classify_ratings`."""
    return classified.filter(F.col("verdict") == ACCEPTED).select(RATING_COLUMNS)


def clean_ratings(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, restricted to ``movies``."""
    return get_accepted_ratings(classify_ratings(raw, movies))


def get_rejected_ratings(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every rejected raw rating row with its original values and the rejection ``reason``."""
    require_columns(raw.columns, ["line_no"], "the raw rating table")
    validated = materialize(_validate_ratings(raw), "judged-ratings")
    valid = validated.filter(F.col("verdict") == ACCEPTED).withColumn(
        "id", F.col("parsed.movie_id")
    )
    valid = _with_catalog_flag(valid, "id", movies, spread_by="line_no")

    precedence = F.struct("parsed.rated_at", "parsed.rating", F.bitwise_not("line_no"))
    accepted = (
        valid.filter("listed")
        .groupBy("parsed.user_id", "parsed.movie_id")
        .agg(F.max_by("line_no", precedence).alias("line_no"))
    )
    duplicates_and_orphans = valid.join(
        accepted.select("line_no"), "line_no", "left_anti"
    )
    rejected = duplicates_and_orphans.unionByName(
        validated.filter(F.col("verdict") != ACCEPTED), allowMissingColumns=True
    )
    return rejected.select(
        "line_no",
        *RATING_COLUMNS,
        _rejection_reason(F.when(F.col("listed"), DUPLICATE).otherwise(ORPHAN))
    )


def count_by_verdict(classified: DataFrame) -> Counter[str]:
    """Count raw rows per verdict. In each accepted group, all but one row count as duplicates."""
    counts: Counter[str] = Counter()
    for verdict, num_rows, num_groups in (
        classified.groupBy("verdict").agg(F.sum("rows"), F.count("*")).collect()
    ):
        counts.update(
            {ACCEPTED: num_groups, DUPLICATE: num_rows - num_groups}
            if verdict == ACCEPTED
            else {verdict: num_rows}
        )
    return counts


def with_rating_features(
    ratings: DataFrame, half_life_days: float | None = 365.0
) -> DataFrame:
    """Add UTC calendar fields, the rating centred on its user's mean, and a time-decay weight.

    The weight halves every ``half_life_days`` before the latest rating; pass ``None`` to omit it.
    """
    rated_at = F.col("rated_at")
    date = utc_date(rated_at)
    features = {
        "rating_datetime": F.timestamp_seconds(rated_at),
        "rating_year": F.year(date),
        "rating_month": F.month(date),
        "rating_day_of_week": F.weekday(date),
        "user_mean_rating": F.col("user_mean_rating"),
        "rating_mean_centered": F.col("rating") - F.col("user_mean_rating"),
    }
    if half_life_days is not None:
        require_positive(half_life_days=half_life_days)
        age_days = (
            ratings.agg(F.max("rated_at")).scalar() - rated_at
        ) / SECONDS_PER_DAY
        features["time_decay_weight"] = F.pow(0.5, age_days / half_life_days)

    # Aggregate and join instead of using a window, which would hold all of a user's ratings in a single task.
    user_means = ratings.groupBy("user_id").agg(
        F.avg("rating").alias("user_mean_rating")
    )
    return ratings.join(user_means, "user_id").select(
        *ratings.columns, *[value.alias(name) for name, value in features.items()]
    )


def _validate_movies(raw: DataFrame) -> DataFrame:
    require_columns(raw.columns, ["line_no", *MOVIE_COLUMNS], "the raw movie table")
    verdict = (
        F.when(is_missing(F.col("movie_id")) | is_missing(F.col("title")), MISSING)
        .when(F.col("id").isNull(), INVALID_MOVIE_ID)
        .otherwise(ACCEPTED)
    )
    return raw.withColumn("id", parse_id(F.col("movie_id"))).withColumn(
        "verdict", verdict
    )


def _validate_ratings(raw: DataFrame) -> DataFrame:
    require_columns(raw.columns, RATING_COLUMNS, "the raw rating table")
    parsed = F.struct(
        [_PARSERS[name](F.col(name)).alias(name) for name in RATING_COLUMNS]
    )
    verdict = (
        F.when(
            F.greatest(*[is_missing(F.col(name)) for name in RATING_COLUMNS]), MISSING
        )
        .when(
            F.greatest(*[F.col("parsed")[name].isNull() for name in RATING_COLUMNS]),
            INVALID_NUMERIC,
        )
        .when(~VALID_RATING_SCALE.contains(F.col("parsed.rating")), INVALID_SCALE)
        .otherwise(ACCEPTED)
    )
    return raw.withColumn("parsed", parsed).withColumn("verdict", verdict)


def _with_catalog_flag(
    ratings: DataFrame, join_key: str, movies: DataFrame, spread_by: str
) -> DataFrame:
    """Add a ``listed`` column: true if ``join_key`` matches a movie id in ``movies``, otherwise null."""
    lookup_df = movies.select(
        F.col("movie_id").alias(join_key), F.lit(True).alias("listed")
    )
    return lookup_join(
        ratings, lookup_df, join_key, [spread_by], movies.count(), how="left"
    )


def _rejection_reason(reason_if_valid: Column) -> Column:
    return (
        F.when(F.col("verdict") == ACCEPTED, reason_if_valid)
        .otherwise(F.col("verdict"))
        .alias("reason")
    )
