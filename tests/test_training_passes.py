"""Tests for block serialization size, example hashing and task counts in each training pass."""

import pickle

import numpy as np
import pyarrow as pa

from matinee.models import factor, layout
from matinee.models.hybrid_block import HybridBlock
from matinee.models.negatives import hash_examples
from matinee.session import get_core_count


def test_hybrid_block_serializes_compactly_and_hashes_full_ids():
    users, positions = np.divmod(np.arange(50_000), 50)
    movies = 2**62 + 20 * positions + users % 20
    table = pa.table(
        {
            "user_id": users - 2**62,
            "movie_id": movies,
            "rating": positions / 10,
            "profile": -movies,
        }
    )
    block = HybridBlock(table)
    assert len(pickle.dumps(vars(block))) < 8 * table.num_rows
    np.testing.assert_array_equal(block._example_keys(), hash_examples(table))


def test_blocks_share_partitions_once_all_cores_are_used(spark, train, monkeypatch):
    def count_partitions(blocks_per_core):
        monkeypatch.setattr(
            layout, "_BLOCK_MULTIPLE", blocks_per_core * get_core_count(spark)
        )
        return factor._build_training_set(train).stored().rows.rdd.getNumPartitions()

    assert [count_partitions(1), count_partitions(6)] == [
        get_core_count(spark),
        2 * get_core_count(spark),
    ]
