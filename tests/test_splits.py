"""Tests for train/validation splits and rating data profiling."""

from collections import Counter

import pytest

from matinee.operators.splits import (
    CohortSettings,
    SplitSettings,
    cold_cohort_split,
    split_ratings,
)
from matinee.plans.splitting import check_split, split_and_save
from matinee.queries import ratings as queries
from matinee.session import GROUP_ROWS_KEY
from matinee.validation import DataCheckError
from tests.brute_force import ReferenceDataset
from tests.helpers import configured, read_csv_rows, create_df


def sizes(split_df):
    """Count each user's rows per split label, returning ``{user_id: Counter}``."""
    counts_by_user = {}
    for row in split_df.collect():
        counts_by_user.setdefault(row.user_id, Counter())[row.split] += 1
    return counts_by_user


def test_holds_out_30_percent_per_user_rounded_down(spark, odd_dir, world):
    split_df = queries.split_train_validation(spark, odd_dir)
    counts = {
        user: len(history)
        for user, history in world.by_user.items()
        if len(history) >= 2
    }
    assert sizes(split_df) == {
        user: Counter(validation=3 * n // 10, train=n - 3 * n // 10)
        for user, n in counts.items()
    }
    assert all(
        world.ratings[row.user_id, row.movie_id] == row.rating
        for row in split_df.collect()
    )


def test_split_depends_on_seed_but_not_partitioning(spark, train):
    baseline_rows = sorted(split_ratings(train.rows).collect())
    with configured(spark, {GROUP_ROWS_KEY: 4}):
        assert (
            sorted(split_ratings(train.rows.repartition(5)).collect()) == baseline_rows
        )
    assert (
        sorted(split_ratings(train.rows, SplitSettings(seed=1)).collect())
        != baseline_rows
    )


def test_split_samples_movies_uniformly(spark):
    ratings_df = spark.range(20_000).selectExpr(
        "id DIV 10 AS user_id", "id % 10 AS movie_id", "3D AS rating"
    )
    holdout_counts_df = (
        split_ratings(ratings_df)
        .filter("split = 'validation'")
        .groupBy("movie_id")
        .count()
    )
    assert [count / 2000 for _, count in holdout_counts_df.collect()] == pytest.approx(
        [0.3] * 10, abs=0.04
    )


def test_user_cap_limits_holdout_to_sampled_users(spark, supplied):
    counts_by_user = sizes(queries.split_capped_users(spark, supplied("sf0.001")))
    sampled_user_counts = [
        counts for counts in counts_by_user.values() if counts["validation"]
    ]
    assert len(sampled_user_counts) == 50
    assert all(
        counts["validation"] == 3 * counts.total() // 10
        for counts in sampled_user_counts
    )


def test_cold_start_cohort_is_excluded_from_training(spark, supplied):
    reference = ReferenceDataset.read(supplied("sf0.01"))
    counts_by_user = sizes(queries.cold_cohort_split(spark, supplied("sf0.01")))
    cold_user_counts = [
        counts for counts in counts_by_user.values() if counts["validation_cold"]
    ]
    known_user_counts = [
        counts for counts in counts_by_user.values() if counts["validation_known"]
    ]
    assert {user: counts.total() for user, counts in counts_by_user.items()} == {
        user: len(history)
        for user, history in reference.by_user.items()
        if len(history) >= 2
    }
    assert (len(cold_user_counts), len(known_user_counts)) == (60, 50)
    assert all(
        counts["validation_cold"] == counts.total() >= 10 for counts in cold_user_counts
    )
    assert all(
        counts["validation_known"] == 3 * counts.total() // 10
        for counts in known_user_counts
    )


def test_cohort_includes_all_active_users_when_fewer_than_requested(train, world):
    counts_by_user = sizes(
        cold_cohort_split(train.rows, CohortSettings(cold_users=1000))
    )
    cold_users = {
        user for user, counts in counts_by_user.items() if counts["validation_cold"]
    }
    assert cold_users == {
        user for user, history in world.by_user.items() if len(history) >= 10
    }


def test_saves_train_and_validation_sets(train, tmp_path):
    saved = split_and_save(
        train.rows, str(tmp_path), SplitSettings(validation_fraction=0.5, min_ratings=1)
    )
    train_rows = read_csv_rows(saved.train_path)
    validation_rows = read_csv_rows(saved.validation_path)
    assert len(train_rows) + len(validation_rows) == train.size
    assert len(validation_rows) == saved.rows.filter("split = 'validation'").count()


@pytest.mark.parametrize(
    ("validation", "message"),
    [
        ([(1, 1)], "1 pairs are in both"),
        ([(3, 1)], "1 validation users are not"),
        ([(1, 5), (2, 5)], "exceed the cap"),
    ],
)
def test_rejects_invalid_split(spark, validation, message):
    schema = "user_id bigint, movie_id bigint"
    with pytest.raises(DataCheckError, match=message):
        check_split(
            create_df(spark, schema, [(1, 1), (2, 1)]),
            create_df(spark, schema, validation),
            max_validation_users=1,
        )


@pytest.mark.parametrize(
    "setting",
    [{"validation_fraction": 1}, {"min_ratings": 0}, {"max_validation_users": 0}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        SplitSettings(**setting)


def test_split_error_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="movie_id, rating, user_id"):
        split_ratings(spark.range(1))


def test_approximate_profile_is_within_five_percent_of_exact(spark, odd_dir, supplied):
    for data_dir in (odd_dir, supplied("sf0.1")):
        approx_df = queries.ratings_profile_approx(spark, data_dir)
        exact_df = queries.ratings_profile(spark, data_dir).select(approx_df.columns)
        for approx_row, exact_row in zip(
            sorted(approx_df.collect()), sorted(exact_df.collect()), strict=True
        ):
            assert approx_row[:2] == exact_row[:2]
            assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)
