"""Tests for distributed ranking and row numbering."""

import pytest
from pyspark.sql import functions as F

from matinee.operators.ordering import with_global_row_number, top_per_group
from tests.helpers import configured


def test_row_numbers_are_contiguous_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_global_row_number(
            spark.range(5000), [F.col("id").cast("string")], "number", start=0
        )
    assert len(numbered_df.inputFiles()) > 1
    assert dict(numbered_df.collect()) == {
        value: index for index, value in enumerate(sorted(range(5000), key=str))
    }


def test_row_numbering_handles_empty_input(spark):
    assert with_global_row_number(spark.range(0), ["id"], "number").collect() == []


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_is_exact_for_small_and_large_limits(spark, limit):
    top_df = top_per_group(
        spark.range(40_000).selectExpr("id", "id % 2 AS key"),
        ["key"],
        ["id"],
        limit,
        "rank",
    )
    assert sorted(top_df.collect()) == [
        (value, value % 2, value // 2 + 1) for value in range(2 * limit)
    ]
