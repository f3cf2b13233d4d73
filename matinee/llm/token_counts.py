"""Exact token counts for every prefix of every text, computed by dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent token pair re-encodes to
itself. The encoding of a prefix therefore ends in the unique token that can follow the last token of the
remaining shorter prefix, and is one token longer than that prefix. A single pass yields the count at every
character, so truncation and token budget queries become lookups.
"""

from array import array
from collections.abc import Iterator
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.arrays import lengths_to_offsets
from matinee.llm.documents import select_texts
from matinee.llm.span_cache import SpanCache
from matinee.llm.tasks import (
    BoundedCache,
    as_bytes,
    broadcast_worker_singleton,
    split_batches_by_bytes,
)
from matinee.llm.words import Spans

# SentencePiece's meta symbol for a space.
_SPACE_MARKER = "▁"

_SELF_TEST_TEXT = (
    "  Unbelievably, the ﬁrst   2024 naïve\ttokenisations\n\n\U00013000 <s> agreed "
)


def count_prefix_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Count tokens with a SentencePiece BPE model, without adding BOS or EOS tokens.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``steps`` for every input row, including duplicates and
    null ids. ``steps`` holds one signed byte per code point: the token count delta for that character.
    Query it with :func:`tokens_in_prefix` and :func:`longest_prefix_within`. Null or empty texts have zero
    tokens, and long texts are never truncated. Other columns are ignored, an empty input returns no rows,
    and no shuffle is needed.

    The model must disable normalisation, use byte fallback and not merge across word or line boundaries.
    """
    model = Path(model_path).read_bytes()
    PrefixTokenCounter(model).check_model()
    get_counter = broadcast_worker_singleton(
        documents.sparkSession, model, PrefixTokenCounter
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            texts = as_bytes(batch["text"])
            deltas = get_counter().steps(texts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": list(map(len, texts)),
                    "n_tokens": [int(text_deltas.sum()) for text_deltas in deltas],
                    "steps": [text_deltas.tobytes() for text_deltas in deltas],
                }
            )

    return select_texts(documents).mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long, steps binary"
    )


def tokens_in_prefix(steps: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` code points encoded on their own, or null for null input."""
    return _query_prefix_counts(
        steps,
        n_chars,
        lambda counts, length: counts[np.clip(length, 0, len(counts) - 1)],
    )


def longest_prefix_within(steps: Column, budget: Column) -> Column:
    """Return the code point length of the longest prefix that fits in ``budget`` tokens, or null for null input.

    Counts are not monotonic: they can decrease when a character completes a token, so the result may be
    longer than the first prefix that exceeds the budget.
    """
    return _query_prefix_counts(
        steps, budget, lambda counts, limit: np.flatnonzero(counts <= max(limit, 0))[-1]
    )


def _query_prefix_counts(steps: Column, query_arg: Column, query_fn) -> Column:
    @F.arrow_udf("long")
    def query_udf(steps_batch: pa.Array, query_args: pa.Array) -> pa.Array:
        results = []
        for deltas, value in zip(steps_batch, query_args.to_pylist()):
            if deltas.is_valid and value is not None:
                counts = np.cumulative_sum(
                    np.frombuffer(deltas.as_py(), np.int8), include_initial=True
                )
                results.append(int(query_fn(counts, value)))
            else:
                results.append(None)
        return pa.array(results, pa.int64())

    return query_udf(steps, query_arg)


class PrefixTokenCounter:
    """Computes prefix token counts for one SentencePiece model by dynamic programming."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARKER, " "): token_id
            for token_id in range(processor.vocab_size())
            if not (
                processor.is_byte(token_id)
                or processor.is_control(token_id)
                or processor.is_unknown(token_id)
            )
        }
        self._beginnings = {
            token[:end] for token in self._ids for end in range(len(token) + 1)
        }
        self._line_tokens = len(processor.encode("\n"))
        self._advance = BoundedCache(self._tokens_ending, capacity=150_000)
        self._may_follow = BoundedCache(self._encodes_to_itself, capacity=340_000)
        self._segment_steps = SpanCache(np.int8)

    def check_model(self) -> None:
        """Raise ``ValueError`` unless the model meets the assumptions required for exact counts."""
        crosses_segments = any(
            "\n" in token or " " in token.lstrip(" ") for token in self._ids
        )
        expected = [
            len(self._library.encode(_SELF_TEST_TEXT[: end + 1]))
            for end in range(len(_SELF_TEST_TEXT))
        ]
        if (
            crosses_segments
            or self.steps([_SELF_TEST_TEXT.encode()])[0].cumsum().tolist() != expected
        ):
            raise ValueError(
                "prefix counts need a BPE model with byte fallback, word splitting and no normalisation"
            )

    def steps(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the change in prefix token count at each code point of each UTF-8 text.

        No token contains a newline, or a space after a non-space character. Texts are therefore split into
        independent segments at those boundaries, and each distinct segment is computed only once.
        """
        padded = [
            b" " + text.replace(_SPACE_MARKER.encode(), b" ") + b"\n" for text in texts
        ]
        joined = b"".join([*padded, bytes(8)])
        data = np.frombuffer(joined, np.uint8)
        is_space = data == ord(" ")
        is_newline = data == ord("\n")
        bounds = np.flatnonzero(
            np.append(
                True, is_space[1:] & ~is_space[:-1] | is_newline[1:] | is_newline[:-1]
            )
        )

        def compute_uncached(indices: np.ndarray) -> list[bytes]:
            spans = zip(bounds[indices].tolist(), bounds[indices + 1].tolist())
            return [
                self._solve(joined[start:end].decode(errors="replace"))
                for start, end in spans
            ]

        deltas, lengths = self._segment_steps.runs(
            Spans(data, bounds[:-1], np.diff(bounds)), compute_uncached
        )
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(bounds, lengths_to_offsets(list(map(len, padded)))[:-1])
        ]
        # Attribute the model's dummy prefix (a leading space) to the first character of each text.
        deltas[offsets + 1] += deltas[offsets]
        return [text_deltas[1:-1] for text_deltas in np.split(deltas, offsets[1:])]

    def _solve(self, segment: str) -> bytes:
        transitions = self._advance
        is_valid_pair = self._may_follow
        suffix, last_tokens, counts = "", [""], [0]
        for char in segment:
            suffix, candidates = transitions[suffix + char]
            for offset, token in candidates:
                if is_valid_pair[last_tokens[offset], token]:
                    last_tokens.append(token)
                    counts.append(counts[offset] + 1)
                    break
            else:
                last_tokens.append("")
                counts.append(counts[-1] + len(char.encode()))
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _tokens_ending(self, text: str) -> tuple[str, list[tuple[int, str]]]:
        """Return the longest suffix that is a token prefix, and the tokens that ``text`` ends with, longest first."""
        suffixes = [
            text[start:]
            for start in range(len(text) + 1)
            if text[start:] in self._beginnings
        ]
        return suffixes[0], [
            (-len(suffix), suffix) for suffix in suffixes if suffix in self._ids
        ]

    def _encodes_to_itself(self, pair: tuple[str, str]) -> bool:
        # Prepend a newline so that the model's dummy prefix cannot merge with the pair.
        encoded = self._library.encode("\n" + "".join(pair))[self._line_tokens :]
        return encoded == [self._ids[token] for token in pair if token]
