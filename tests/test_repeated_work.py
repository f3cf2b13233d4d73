"""Tests that model comparison avoids redundant per-rating or per-model work."""

from matinee.operators import similarity
from matinee.operators.ratings import RatingSet
from matinee.session import GROUP_ROWS_KEY
from tests.helpers import configured


def test_ratings_are_shuffled_to_tiles_in_batches(spark, monkeypatch):
    df = spark.range(0, 20_000, numPartitions=2)
    ratings = RatingSet.of(
        df.selectExpr(
            "id DIV 20 AS user_id", "id % 20 AS movie_id", "id % 20 / 4 AS rating"
        )
    )
    shuffled_row_count = spark.sparkContext.accumulator(0)
    original_unpack = similarity._unpacked

    def unpack_spy(packed_table):
        shuffled_row_count.add(packed_table.num_rows)
        return original_unpack(packed_table)

    monkeypatch.setattr(similarity, "_unpacked", unpack_spy)
    with configured(spark, {GROUP_ROWS_KEY: 2000}):
        pairs = similarity.squared_differences(ratings).collect()
    assert sorted(pairs) == [
        (a, b, 1000, 1000 * (a - b) ** 2 / 16)
        for a in range(20)
        for b in range(a + 1, 20)
    ]
    assert 0 < shuffled_row_count.value < ratings.size / 20
