"""Find the top movie groups for a genre preference by a best-first merge of ranked posting lists.

A ``shelf`` identifies a group of movies with the same set of genres; groups are numbered by rank, best first.
A preference (``taste``) needs only the top few groups per ``overlap``, the number of preferred genres a group has.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions import arrays
from matinee.functions.arrays import ArrowBatch
from matinee.models.shards import (
    MovieShards,
    replicate_across_shards,
    shard_for_movie,
    required_shard_count,
)

# The upper bound of the merge window grows by this factor on each iteration.
_GROWTH_FACTOR = 8
_PREFERENCES_PER_BATCH = 256


class GenrePostings:
    """An inverted index from genre to ranked movie groups; broadcast if small enough, otherwise sharded.

    Args:
        movie_groups: One row per group, with ``shelf`` and ``genre_keys``.
        size: The number of groups plus the number of (group, genre) pairs.
    """

    def __init__(self, movie_groups: DataFrame, size: int) -> None:
        count = required_shard_count(movie_groups.sparkSession, 16 * size)
        members = movie_groups.select(
            "shelf", F.explode_outer("genre_keys").alias("genre")
        )
        self._shards = MovieShards(
            members.withColumn("shard", shard_for_movie("shelf", count)),
            count,
            _prepare,
            0,
        )

    def leading_shelves(self, preferences: DataFrame) -> DataFrame:
        """Return the top ``length`` groups per shard and overlap for each preference's ``genres``.

        The output columns are ``taste, length, overlap, shelf``.
        """
        queries = replicate_across_shards(preferences, self._shards.count)
        schema = "taste long, length int, overlap long, shelf long"
        return self._shards.apply(queries, _merge_postings_batches, schema, key="taste")


class _PostingsIndex(NamedTuple):
    shelves: np.ndarray
    genres: np.ndarray
    edges: np.ndarray
    places: np.ndarray


def merge_postings(
    postings: list[np.ndarray], size: int, limit: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the first ``limit`` positions below ``size`` per overlap, their overlaps, and the number scanned.

    Once the buckets for all overlaps below k are full, a position qualifies only if it is in at least k posting
    lists, and therefore in one of the shortest. Only those are scanned; the longest are probed by binary search.
    """
    postings, remaining = sorted(postings, key=len), np.full(len(postings) + 1, limit)
    results, scanned, low, high = [], 0, 0, _GROWTH_FACTOR * limit
    while low < size and remaining.any():
        min_overlap = np.flatnonzero(remaining)[0]
        windows = [
            plist[slice(*plist.searchsorted([low, high]))]
            for plist in postings[: len(postings) - min_overlap + 1]
        ]
        positions = (
            arrays.distinct(np.concatenate(windows))
            if min_overlap
            else np.arange(low, min(high, size))
        )
        overlaps = np.zeros(len(positions), np.int64)
        for plist in postings:
            overlaps += (
                plist.take(plist.searchsorted(positions), mode="clip") == positions
            )
        counts = np.bincount(overlaps, minlength=len(remaining))
        take_counts = np.minimum(counts, remaining)
        top_idx = np.argsort(overlaps, kind="stable")[
            arrays.concat_ranges(arrays.lengths_to_offsets(counts)[:-1], take_counts)
        ]
        results.append(np.array([positions[top_idx], overlaps[top_idx]]))
        remaining, scanned, low, high = (
            remaining - take_counts,
            scanned + len(positions),
            high,
            _GROWTH_FACTOR * high,
        )
    return *np.hstack(results), scanned


def _prepare(members: pa.Table) -> tuple:
    group_ids = np.unique(members["shelf"])
    members = members.drop_null().sort_by(
        [("genre", "ascending"), ("shelf", "ascending")]
    )
    genres, lengths = np.unique(members["genre"], return_counts=True)
    return (
        group_ids,
        genres,
        arrays.lengths_to_offsets(lengths),
        np.searchsorted(group_ids, arrays.values(members, "shelf")),
    )


def _merge_postings_batches(
    batches: Iterable[ArrowBatch], shard: tuple
) -> Iterator[pa.RecordBatch]:
    index = _PostingsIndex(*shard)
    for queries in (
        rows
        for batch in batches
        for rows in arrays.iter_chunks(batch, _PREFERENCES_PER_BATCH)
    ):
        (genres, offsets), merged = (
            arrays.lookup_id_indices(queries, "genres", index.genres),
            [],
        )
        for query_genres, limit in zip(
            np.split(genres, offsets[1:-1]), queries["length"].to_pylist()
        ):
            postings = [
                index.places[index.edges[genre] : index.edges[genre + 1]]
                for genre in query_genres
            ]
            merged.append(merge_postings(postings, len(index.shelves), limit))
        positions, overlaps, _ = zip(*merged)
        key_cols = {
            name: np.repeat(arrays.values(queries, name), list(map(len, positions)))
            for name in ("taste", "length")
        }
        result_cols = {
            "overlap": np.concatenate(overlaps),
            "shelf": index.shelves[np.concatenate(positions)],
        }
        yield pa.record_batch(key_cols | result_cols)
