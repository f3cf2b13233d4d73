"""Top-k cosine similarity join on genre sets, raising the threshold as neighbours are found (Xiao et al., 2009).

Each set's genres are sorted by ascending frequency. Two sets whose suffixes from their first common genre have
lengths i and j share at most min(i, j) genres. Postings are grouped by genre, set size and suffix length, so each
group has one similarity upper bound per query. A query scans the groups in descending bound order and stops when
the bound falls below the similarity of its k-th neighbour.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matinee.functions import arrays
from matinee.functions.arrays import ArrowBatch
from matinee.functions.numeric import COMPARISON_SCALE
from matinee.models.shards import (
    MovieShards,
    replicate_across_shards,
    shard_for_movie,
    required_shard_count,
)

_MATCH_SCHEMA = "profile string, other_movie_id long, similarity double"
_SEARCHES_PER_BATCH = 1024


def find_nearest_movies(
    candidates: DataFrame, size_bytes: int, queries: DataFrame, depth: int
) -> DataFrame:
    """Return up to ``depth`` nearest movies per query and shard as ``profile, other_movie_id, similarity``.

    Candidates that cannot outrank the already known neighbours may be pruned.

    Args:
        candidates: One row per ``profile`` (genres joined by '|') with the lowest ``ids`` of its movies.
        size_bytes: An upper bound on the size of the candidate index.
        queries: Rows of ``profile``, ``least_size`` (the minimum genre count of the profiles to compare with)
            and ``known`` (the similarities of neighbours already found).
    """
    shard_count = required_shard_count(candidates.sparkSession, size_bytes)
    shards = MovieShards(
        candidates.withColumn("shard", shard_for_movie("profile", shard_count)),
        shard_count,
        _prepare,
        0,
    )
    return shards.apply(
        replicate_across_shards(queries, shard_count),
        partial(_search_batches, depth=depth),
        _MATCH_SCHEMA,
        "profile",
    )


class ProfileIndex(NamedTuple):
    """Inverted index over a set of profiles, holding their genres, movie ids and grouped postings.

    ``numbers`` maps genre names to frequency ranks, ``group_rests`` holds suffix lengths, and each
    ``*_edges`` array holds segment offsets.
    """

    numbers: dict[str, int]
    genres: np.ndarray
    genre_edges: np.ndarray
    ids: np.ndarray
    id_edges: np.ndarray
    group_edges: np.ndarray
    group_sizes: np.ndarray
    group_rests: np.ndarray
    posting_edges: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, profiles: pa.Table) -> "ProfileIndex":
        """Build the index from a table with ``profile`` and ``ids`` columns."""
        genre_lists = pc.split_pattern(profiles["profile"], "|").combine_chunks()
        encoded = genre_lists.flatten().dictionary_encode()
        sizes = np.asarray(genre_lists.value_lengths(), np.int64)
        frequency_ranks = np.argsort(
            np.argsort(np.bincount(encoded.indices), kind="stable")
        )
        profile_indices = arrays.owners(sizes)
        genres = frequency_ranks[encoded.indices]
        genres = genres[np.lexsort((genres, profile_indices))]
        group_keys = np.array(
            [
                genres,
                sizes[profile_indices],
                sizes[profile_indices] - arrays.concat_ranges(0, sizes),
            ]
        )
        order = np.lexsort(group_keys[::-1])
        group_starts = np.flatnonzero(
            np.diff(group_keys[:, order], prepend=-1).any(axis=0)
        )
        group_genres, group_sizes, suffix_lengths = group_keys[:, order[group_starts]]
        ids, movie_counts = arrays.flatten_list_column(profiles, "ids")
        return cls(
            numbers=dict(zip(encoded.dictionary.to_pylist(), frequency_ranks.tolist())),
            genres=genres,
            genre_edges=arrays.lengths_to_offsets(sizes),
            ids=ids,
            id_edges=arrays.lengths_to_offsets(movie_counts),
            group_edges=arrays.lengths_to_offsets(np.bincount(group_genres)),
            group_sizes=group_sizes,
            group_rests=suffix_lengths,
            posting_edges=np.append(group_starts, len(order)),
            postings=profile_indices[order],
        )

    def search(
        self, profile: str, least_size: int, known: list[float], depth: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and similarities of the nearest movies, and the number of profiles compared."""
        genres = profile.split("|")
        genre_ids = np.sort(
            np.array(
                [self.numbers[genre] for genre in genres if genre in self.numbers],
                np.int64,
            )
        )
        positions, groups = _expand_segments(self.group_edges, genre_ids)
        bounds = np.minimum(
            len(genre_ids) - positions, self.group_rests[groups]
        ) / np.sqrt(len(genres) * self.group_sizes[groups])
        order = np.argsort(-bounds)
        order = order[self.group_sizes[groups[order]] >= least_size]
        groups = groups[order]
        bounds = bounds[order] + 1 / COMPARISON_SCALE
        posting_offsets = arrays.lengths_to_offsets(
            self.posting_edges[groups + 1] - self.posting_edges[groups]
        )

        visited = np.empty(0, np.int64)
        ids = np.empty(0, np.int64)
        similarities = np.empty(0)
        start = 0
        while start < (
            scan_limit := np.count_nonzero(
                bounds >= _top_k_threshold([*known, *similarities], depth)
            )
        ):
            stop = min(
                np.searchsorted(posting_offsets, 2 * posting_offsets[start] + depth),
                scan_limit,
            )
            candidates = np.setdiff1d(
                self.postings[
                    _expand_segments(self.posting_edges, groups[start:stop])[1]
                ],
                visited,
            )
            candidate_indices, flat_indices = _expand_segments(
                self.genre_edges, candidates
            )
            overlaps = np.bincount(
                candidate_indices, np.isin(self.genres[flat_indices], genre_ids)
            )
            cosines = overlaps / np.sqrt(len(genres) * np.bincount(candidate_indices))
            candidate_indices, flat_indices = _expand_segments(
                self.id_edges, candidates
            )
            ids = np.append(ids, self.ids[flat_indices])
            similarities = np.append(similarities, cosines[candidate_indices])
            top_k = np.lexsort((ids, -np.rint(similarities * COMPARISON_SCALE)))[:depth]
            visited = np.append(visited, candidates)
            ids = ids[top_k]
            similarities = similarities[top_k]
            start = stop
        return ids, similarities, len(visited)


def _expand_segments(
    offsets: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each element of the selected segments, return its segment's position in ``segments`` and its flat index."""
    lengths = offsets[segments + 1] - offsets[segments]
    return arrays.owners(lengths), arrays.concat_ranges(offsets[segments], lengths)


def _top_k_threshold(similarities: list[float], depth: int) -> float:
    return sorted(similarities)[-depth] if len(similarities) >= depth else 0.0


def _prepare(profiles: pa.Table) -> tuple:
    return tuple(ProfileIndex.of(profiles))


def _search_batches(
    batches: Iterable[ArrowBatch], shard: tuple, depth: int
) -> Iterator[pa.RecordBatch]:
    index = ProfileIndex(*shard)
    for query_batch in (
        chunk
        for batch in batches
        for chunk in arrays.iter_chunks(batch, _SEARCHES_PER_BATCH)
    ):
        queries = query_batch.select(["profile", "least_size", "known"]).to_pylist()
        ids, similarities, _ = zip(
            *(index.search(**query, depth=depth) for query in queries)
        )
        profiles = query_batch["profile"].take(
            arrays.owners(np.array(list(map(len, ids))))
        )
        matches = {
            "other_movie_id": np.concatenate(ids),
            "similarity": np.concatenate(similarities),
        }
        yield pa.record_batch({"profile": profiles} | matches)
