"""Byte-level BPE encoding over overlapping chunks, and decoding.

Each text is split into overlapping chunks, which are pre-tokenised independently. A chunk's first and last
pre-tokens may be wrong because it lacks the surrounding context, but adjacent chunks agree from any boundary
they share. The chunks are merged at that boundary, and each pre-token is encoded independently.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format trainers read.
"""

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import to_list_column
from matinee.llm.documents import key_columns, select_texts
from matinee.llm.tasks import (
    BoundedCache,
    as_bytes,
    map_rows,
    broadcast_worker_singleton,
    slice_by_bytes,
)
from matinee.llm.token_ids import TOKEN_ID_BYTES, TOKEN_ID_DTYPE, pack_token_ids
from matinee.session import repartition_across_cores
from matinee.validation import require_at_least, require_positive

# The pre-tokenisation regex used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of trailing pre-tokens that a chunk boundary can affect: a truncated "'re" splits into two.
_UNSTABLE_PRETOKENS = 2

_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f]")
_UNASSIGNED = 0xFFFF

ChunkScan = tuple[int, list[str]]


def encode(
    documents: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 65_536,
    overlap_chars: int = 256,
) -> DataFrame:
    """Encode each text using a tiktoken rank file, without special tokens: ``doc_id, n_tokens, token_ids``.

    Each input row produces one output row, including duplicate rows and null ids; a null or empty text has no
    tokens. Other columns are ignored, and empty input produces no rows.

    The chunks of a long text are pre-tokenised in parallel tasks, while single-chunk texts are not
    shuffled. Chunk and overlap sizes never change the result. ``pattern`` must match every character, use
    no lookbehind, and look ahead by at most one pre-token.
    """
    require_positive(chunk_chars=chunk_chars)
    require_at_least(0, overlap_chars=overlap_chars)
    get_codec = broadcast_worker_singleton(
        documents.sparkSession,
        _read_ranks(ranks_path),
        lambda ranks: _Codec(ranks, pattern),
    )

    def chunk_text(text_bytes: bytes) -> Iterator[tuple[int, str]]:
        text = text_bytes.decode(errors="replace")
        for start in range(0, max(len(text), 1), chunk_chars):
            yield start, text[start : start + chunk_chars + overlap_chars]

    def explode_chunks(rows):
        for doc_id, key_hash, text in rows:
            for start, chunk in chunk_text(text):
                yield doc_id, key_hash, start, chunk

    def pre_tokenize(chunks):
        for *chunk_key, chunk in chunks:
            yield *chunk_key, chunk, pack_token_ids(
                [len(pretoken) for pretoken in get_codec().split(chunk)]
            )

    def encode_long_texts(chunks):
        for (doc_id, _), doc_chunks in groupby(chunks, itemgetter(0, 1)):
            scans = []
            for start, duplicates in groupby(doc_chunks, itemgetter(2)):
                *_, chunk, lengths = next(duplicates)
                n_copies = 1 + sum(1 for _ in duplicates)
                scans.append(
                    (
                        start,
                        _split_by_lengths(
                            chunk, np.frombuffer(lengths, TOKEN_ID_DTYPE).tolist()
                        ),
                    )
                )
            yield from [(doc_id, get_codec().encode(scans))] * n_copies

    def encode_short_texts(rows):
        for doc_id, text in rows:
            yield doc_id, get_codec().encode(
                (start, get_codec().split(chunk)) for start, chunk in chunk_text(text)
            )

    texts = select_texts(documents, *key_columns()).select(
        "doc_id", "key_hash", F.col("text").cast("binary")
    )
    is_long = F.length("text") > chunk_chars
    chunk_schema = "doc_id long, key_hash long, start long, text string"
    result_schema = "doc_id long, token_ids binary"

    chunks = repartition_across_cores(
        map_rows(texts.filter(is_long), explode_chunks, chunk_schema),
        "doc_id",
        "key_hash",
        "start",
    )
    scanned = map_rows(chunks, pre_tokenize, f"{chunk_schema}, lengths binary")
    by_document = repartition_across_cores(
        scanned, "doc_id", "key_hash"
    ).sortWithinPartitions("doc_id", "key_hash", "start")
    encoded = map_rows(
        texts.filter(~is_long).drop("key_hash"), encode_short_texts, result_schema
    ).unionByName(map_rows(by_document, encode_long_texts, result_schema))
    return encoded.select(
        "doc_id",
        (F.length("token_ids") / TOKEN_ID_BYTES).cast("long").alias("n_tokens"),
        "token_ids",
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace the binary column ``decoded`` with the concatenated bytes of the tokens in ``token_ids``.

    The bytes are not decoded as UTF-8, because a slice of ids may end in the middle of a character. Null
    ``token_ids`` produce null, and an out-of-vocabulary id raises an error.
    """

    def build_vocabulary(ranks: dict[bytes, int]) -> pa.Array:
        id_to_token = {rank: token for token, rank in ranks.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    get_vocabulary = broadcast_worker_singleton(
        encoded.sparkSession, _read_ranks(ranks_path), build_vocabulary
    )

    def decode_slice(token_ids: pa.Array) -> pa.Array:
        tokens = get_vocabulary().take(
            np.frombuffer(b"".join(as_bytes(token_ids)), TOKEN_ID_DTYPE)
        )
        return pc.binary_join(
            to_list_column(
                tokens, np.asarray(pc.binary_length(token_ids)) // TOKEN_ID_BYTES
            ),
            b"",
        )

    @F.arrow_udf("binary")
    def decode_token_ids(token_ids: pa.Array) -> pa.Array:
        filled_ids = token_ids.fill_null(b"") if token_ids.null_count else token_ids
        decoded = pa.concat_arrays(
            [
                decode_slice(filled_ids[row_slice])
                for row_slice in slice_by_bytes(filled_ids)
            ]
        )
        return (
            pc.if_else(token_ids.is_valid(), decoded, None)
            if token_ids.null_count
            else decoded
        )

    return encoded.withColumn("decoded", decode_token_ids("token_ids"))


def merge_chunk_scans(
    scans: Iterable[ChunkScan], split: Callable[[str], list[str]]
) -> Iterator[list[str]]:
    """Merge each chunk's ``(start, pre-tokens)`` into the pre-tokens of the full text, yielded in batches.

    If adjacent chunks share no boundary, for example inside a very long word, the text is pre-tokenised
    again from the last stable boundary.
    """
    scans = iter(scans)
    start, pretokens = next(scans)
    for next_start, next_pretokens in scans:
        offsets = list(accumulate(map(len, pretokens), initial=start))
        next_offsets = {
            offset: index
            for index, offset in enumerate(
                accumulate(map(len, next_pretokens), initial=next_start)
            )
        }
        n_stable = max(len(pretokens) - _UNSTABLE_PRETOKENS, 0)
        shared_index = next(
            (index for index in range(n_stable + 1) if offsets[index] in next_offsets),
            None,
        )
        if shared_index is None:
            yield pretokens[:n_stable]
            start = offsets[n_stable]
            pretokens = split(
                "".join(pretokens[n_stable:])
                + "".join(next_pretokens)[offsets[-1] - next_start :]
            )
        else:
            yield pretokens[:shared_index]
            start = offsets[shared_index]
            pretokens = next_pretokens[next_offsets[offsets[shared_index]] :]
    yield pretokens


class _Codec:
    def __init__(self, ranks: dict[bytes, int], pattern: str) -> None:
        bpe_encode = _build_encoding(r"(?s).+", ranks).encode_ordinary
        self._piece_ids = BoundedCache(
            lambda pretoken: pack_token_ids(bpe_encode(pretoken))
        )
        self._find_all = regex.compile(pattern).findall
        self._known_characters = _UnicodeMaskTable()

    def split(self, text: str) -> list[str]:
        if (
            _NON_LATIN_PATTERN.search(text)
            and (masked := text.translate(self._known_characters)) != text
        ):
            return _split_by_lengths(text, map(len, self._find_all(masked)))
        return self._find_all(text)

    def encode(self, scans: Iterable[ChunkScan]) -> bytes:
        return b"".join(
            b"".join(map(self._piece_ids.__getitem__, batch))
            for batch in merge_chunk_scans(scans, self.split)
        )


class _UnicodeMaskTable(dict):
    """A translation table that masks letters and digits that are too new for tiktoken's Unicode tables."""

    def __init__(self) -> None:
        super().__init__()
        pattern = r"[\p{L}\p{N}]"
        self._matches_here = regex.compile(pattern).match
        self._matches_there = _build_encoding(
            pattern, {bytes([byte]): byte for byte in range(256)}
        ).encode_ordinary

    def __missing__(self, code: int) -> int:
        self[code] = (
            _UNASSIGNED
            if self._matches_here(chr(code)) and not self._matches_there(chr(code))
            else code
        )
        return self[code]


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _split_by_lengths(text: str, lengths: Iterable[int]) -> list[str]:
    return [text[start:end] for start, end in pairwise(accumulate(lengths, initial=0))]


def _read_ranks(path: str) -> dict[bytes, int]:
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
