"""Tests for salting skewed keys in proportion to their row counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from matinee.operators.skew import (
    SALT_COLUMN,
    Salts,
    lookup_join,
    salted_join,
    with_group_stats,
)
from matinee.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests.helpers import configured

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 150,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def create_skewed_df(spark, size):
    """Create a DataFrame whose key is -1 in 50% of rows, -2 in 10% and null in 10%; other keys have 10 rows each."""
    key_expr = "CASE WHEN id % 10 < 5 THEN -1 WHEN id % 10 = 5 THEN -2 WHEN id % 10 > 6 THEN id DIV 100 * 10 + id % 10 END"
    return spark.range(size).selectExpr("id", f"{key_expr} AS key")


def count_rows_per_salt(salts, df):
    return {
        (key, salt): count
        for key, salt, count in salts.deal(df, ["id"])
        .groupBy("key", SALT_COLUMN)
        .count()
        .collect()
    }


@pytest.mark.parametrize(
    ("size", "limit"), [(60_000, 200), (600_000, 2000)], ids=["all rows", "a sample"]
)
def test_salt_count_is_proportional_to_key_frequency(spark, size, limit):
    skewed_df = create_skewed_df(spark, size)
    salts = Salts.weighed(skewed_df, ["key"], limit)
    salts_per_key = Counter(
        row.key for row in salts.copy(skewed_df.select("key").distinct()).collect()
    )
    assert [salts_per_key.pop(key) for key in (-1, -2, None)] == pytest.approx(
        [150, 30, 30], abs=2
    )
    assert set(salts_per_key.values()) == {1}
    assert max(count_rows_per_salt(salts, skewed_df).values()) < 1.3 * limit


@pytest.mark.parametrize(("broadcast_bytes", "usual"), [(100, 30), (10, 150)])
def test_hot_keys_above_broadcast_threshold_are_still_salted(
    spark, broadcast_bytes, usual
):
    skewed_df = create_skewed_df(spark, 60_000)
    with configured(spark, {BROADCAST_BYTES_KEY: broadcast_bytes}):
        salts = Salts.weighed(skewed_df, ["key"], 200)
    assert salts.usual == usual
    assert max(count_rows_per_salt(salts, skewed_df).values()) < 1.3 * 200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("size", [0, 3000])
def test_salted_lookup_join_matches_unsalted_join(spark, how, size):
    skewed_df = create_skewed_df(spark, size)
    lookup_df = spark.range(400).selectExpr(
        "if(id = 9, NULL, id DIV 2 - 1) AS key", "id AS value"
    )
    with configured(spark, {BROADCAST_BYTES_KEY: 1000, GROUP_ROWS_KEY: 20}):
        joined_df = lookup_join(skewed_df, lookup_df, "key", ["id"], 400, how=how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_hot_key_is_distributed_across_all_shuffle_partitions(spark):
    with configured(spark, MANY_PARTITIONS_CONF | {GROUP_ROWS_KEY: 20}):
        joined_df = with_group_stats(
            create_skewed_df(spark, 60_000),
            ["key"],
            [F.count("*").alias("size")],
            ["id"],
        )
        result = joined_df.select(
            "size", F.spark_partition_id().alias("task")
        ).collect()
    assert joined_df.columns == ["key", "id", "size"]
    assert Counter(row.size for row in result) == {
        30_000: 30_000,
        6000: 6000,
        10: 18_000,
    }
    hot_key_rows_per_partition = Counter(
        row.task for row in result if row.size == 30_000
    )
    assert len(hot_key_rows_per_partition) == 150
    assert max(hot_key_rows_per_partition.values()) < 30_000 / 63


@pytest.mark.parametrize("how", ["inner", "left"])
def test_splitting_hot_salt_buckets_preserves_join_results(spark, how):
    skewed_df = create_skewed_df(spark, 3000)
    lookup_df = spark.range(400).selectExpr(
        "if(id = 9, NULL, id DIV 2 - 1) AS key", "id AS value"
    )
    with configured(spark, MANY_PARTITIONS_CONF | {GROUP_ROWS_KEY: 5}):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
