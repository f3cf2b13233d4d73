"""Text encoding from a ``tokenizers`` definition, caching distinct pre-tokens when the tokenizer allows it."""

import json
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from matinee.functions.arrays import lengths_to_offsets, concat_ranges
from matinee.llm.span_cache import SpanCache
from matinee.llm.token_ids import TOKEN_ID_DTYPE, pack_token_ids
from matinee.llm.words import Spans, Words

# Maps UTF-8 texts to their concatenated token ids and the token count of each text.
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

# Normalisation and pre-tokenization used by CLIP-style word-level BPE vocabularies. This pipeline drops all
# whitespace and encodes each word independently of its position.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_SPACE, _LETTER, _DIGIT, _MARK, _UNUSUAL = range(5)

# UTF-8 lead byte of the characters from À to ÿ.
_LATIN_LEAD_BYTE = 0xC3

# Byte-level vocabularies map bytes that have no visible Latin-1 character to U+0100 onwards.
_BYTE_ALPHABET = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def text_encoder(definition: str) -> Encoder:
    """Build an encoder that matches ``tokenizers`` output without special tokens, truncation or padding."""
    config = json.loads(definition)
    # Release the vocabulary before ``tokenizers`` parses it again, to avoid holding two copies in memory.
    config["model"] = {"dropout": config["model"].get("dropout")}
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_word_level_encoding(config):
        return _WordEncoder(
            tokenizer, [token["content"] for token in config["added_tokens"]]
        )

    def encode_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.frombuffer(_encode_with_tokenizer(tokenizer, text), TOKEN_ID_DTYPE)
            for text in texts
        ]
        return np.concatenate(encoded), np.array(list(map(len, encoded)))

    return encode_texts


class _WordEncoder:
    """Encoder with vectorised lowercasing and pre-tokenization for ASCII and Western European words.

    ``tokenizers`` spends most of its time tracking offsets, so these pre-tokens go directly to its BPE merge
    step. Words with any other character, an apostrophe or an added token fall back to the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, added_tokens: list[str]) -> None:
        self._tokenizer = tokenizer
        self._cache = SpanCache(TOKEN_ID_DTYPE, slot_bits=20)
        self._added = [re.compile(re.escape(token.encode())) for token in added_tokens]
        self._kinds = bytes(_ascii_char_class(chr(byte)) for byte in range(256))
        latin_chars = [
            bytes([_LATIN_LEAD_BYTE, byte]).decode(errors="ignore") * (byte >= 0x80)
            for byte in range(256)
        ]
        self._ends_letter = np.array([char.isalpha() for char in latin_chars])
        self._ends_capital = np.array([char.isupper() for char in latin_chars])

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        data, char_classes = self._prepared(words)
        bounds = (
            np.flatnonzero(
                (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _DIGIT)
            )
            + 1
        )
        is_piece = char_classes[bounds[:-1]] != _SPACE
        starts = bounds[:-1][is_piece]
        ends = bounds[1:][is_piece]
        buffer = data.tobytes()
        tokenize = self._tokenizer.model.tokenize

        def encode_piece(start: int, end: int, char_class: int) -> bytes:
            if char_class == _UNUSUAL:
                return _encode_with_tokenizer(self._tokenizer, buffer[start:end])
            piece = buffer[start:end].decode("latin-1")
            return pack_token_ids(
                [
                    token.id
                    for token in tokenize(
                        piece if piece.isascii() else piece.translate(_BYTE_ALPHABET)
                    )
                ]
            )

        def encode_uncached(indices: np.ndarray) -> list[bytes]:
            return list(
                map(
                    encode_piece,
                    starts[indices].tolist(),
                    ends[indices].tolist(),
                    char_classes[starts[indices]].tolist(),
                )
            )

        ids, lengths = self._cache.runs(
            Spans(data, starts, ends - starts), encode_uncached
        )
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(starts, words.text_starts)],
            append=len(ids),
        )

    def _prepared(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercased bytes and the character class of each byte.

        Words that need the full pipeline are left unchanged and classed as ``_UNUSUAL``.
        """
        buffer = words.data.tobytes()
        data = np.frombuffer(bytearray(buffer.lower()), np.uint8)
        char_classes = np.frombuffer(bytearray(buffer.translate(self._kinds)), np.uint8)
        continuation_offsets = np.flatnonzero(data == _LATIN_LEAD_BYTE) + 1
        continuation_offsets = continuation_offsets[
            self._ends_letter[data[continuation_offsets]]
        ]
        char_classes[continuation_offsets - 1] = char_classes[continuation_offsets] = (
            _LETTER
        )
        data[
            continuation_offsets[self._ends_capital[data[continuation_offsets]]]
        ] += ord("a") - ord("A")

        added_starts = np.array(
            [
                match.start()
                for pattern in self._added
                for match in pattern.finditer(buffer)
            ],
            np.int64,
        )
        is_fallback = np.zeros(len(words.starts), bool)
        is_fallback[
            np.searchsorted(
                words.starts,
                np.append(np.flatnonzero(char_classes == _UNUSUAL), added_starts),
                "right",
            )
            - 1
        ] = True
        fallback_offsets = concat_ranges(
            words.starts[is_fallback], words.lengths[is_fallback]
        )
        data[fallback_offsets], char_classes[fallback_offsets] = (
            words.data[fallback_offsets],
            _UNUSUAL,
        )
        return data, char_classes


def _encode_with_tokenizer(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_token_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _ascii_char_class(char: str) -> int:
    if char in " \t\n\v\f\r":
        return _SPACE
    if not "!" <= char <= "~" or char == "'":
        return _UNUSUAL
    return _LETTER if char.isalpha() else _DIGIT if char.isdigit() else _MARK


def _supports_word_level_encoding(config: dict) -> bool:
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and not config["model"].get("dropout")
        and not any(
            token["normalized"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
