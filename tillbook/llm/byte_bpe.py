"""Byte-level BPE encoding and decoding, with character offsets for each token."""

import base64
import uuid
from dataclasses import dataclass, field
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tillbook.llm.batches import map_bytes
from tillbook.llm.columns import with_struct_fields
from tillbook.llm.wordwise import (
    ENCODER_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    Encoder,
    CachedWordEncoder,
)

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENS_SCHEMA = "token_ids binary, n_tokens long"
_OFFSETS_SCHEMA = "token_starts array<int>, token_ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary"


def _build_byte_to_char() -> str:
    """Map each byte to its Latin-1 character if visible, else the next code point from U+0100."""
    fallback_code_points = iter(range(0x100, 0x200))
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return "".join(
        chr(byte if byte in visible else next(fallback_code_points))
        for byte in range(256)
    )


BYTE_TO_CHAR = _build_byte_to_char()
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(BYTE_TO_CHAR)}


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file (one base64 token and rank per line) and its split pattern."""

    ranks: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file on the driver, so executors do not need access to it."""
        return cls(Path(path).read_bytes(), pattern)

    def tokens(self) -> dict[str, int]:
        """Return the token-to-id mapping, with each token byte represented as one character."""
        entries = (line.split() for line in self.ranks.splitlines() if line.strip())
        token_to_id = {
            base64.b64decode(token).decode("latin-1").translate(BYTE_TO_CHAR): int(rank)
            for token, rank in entries
        }
        if not token_to_id.keys() >= set(BYTE_TO_CHAR):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return token_to_id

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that always merges the adjacent pair forming the lowest-rank token."""
        token_to_id = self.tokens()
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(token_to_id, key=token_to_id.get)
            for split_index in range(1, len(token))
            if token[:split_index] in token_to_id and token[split_index:] in token_to_id
        ]
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return tokenizer


def encode(docs: DataFrame, vocabulary: Vocabulary, offsets: bool = True) -> DataFrame:
    """Add `token_ids` and `n_tokens` to every row. Special tokens are not added or recognised.

    The ids are packed as little-endian unsigned 32-bit integers. With `offsets`, the arrays
    `token_starts` and `token_ends` give each token's span in code points (zero-based, end
    exclusive). A character split across tokens is included in each of their spans.

    Null or empty text produces no tokens. Does not shuffle.
    """
    encode_batch = partial(
        _encode_texts, vocabulary=vocabulary, offsets=offsets, job=uuid.uuid4()
    )
    output_schema = (
        f"{_TOKENS_SCHEMA}, {_OFFSETS_SCHEMA}" if offsets else _TOKENS_SCHEMA
    )
    return with_struct_fields(
        docs,
        map_bytes(_valid_utf8_text(), encode_batch, output_schema, ENCODER_SLICE_BYTES),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into `decoded_bytes` and `decoded_text`. Null input gives empty output.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across
    tokens. If the ids start or end mid-character, as can happen in a document slice,
    `decoded_bytes` keeps the partial bytes and `decoded_text` shows U+FFFD. An out-of-vocabulary
    id produces U+FFFD in both columns.
    """

    def decode_batch(sequences: list[bytes]) -> list[dict]:
        return [_decode_token_ids(packed_ids, vocabulary) for packed_ids in sequences]

    return _with_decoded_text(
        with_struct_fields(
            df, map_bytes(F.col("token_ids"), decode_batch, _DECODED_SCHEMA)
        )
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine `encode` and `decode`, using one Python worker per task instead of two."""
    job = uuid.uuid4()

    def round_trip_batch(texts: list[bytes]) -> list[dict]:
        records = _encode_texts(texts, vocabulary, offsets=True, job=job)
        return [
            record | _decode_token_ids(record["token_ids"], vocabulary)
            for record in records
        ]

    output_schema = f"{_TOKENS_SCHEMA}, {_OFFSETS_SCHEMA}, {_DECODED_SCHEMA}"
    results = map_bytes(
        _valid_utf8_text(), round_trip_batch, output_schema, ENCODER_SLICE_BYTES
    )
    return _with_decoded_text(with_struct_fields(docs, results))


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("text")


def _with_decoded_text(decoded: DataFrame) -> DataFrame:
    decoded_text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return decoded.withColumn("decoded_text", decoded_text)


def _encode_texts(
    texts: list[bytes], vocabulary: Vocabulary, offsets: bool, job: object
) -> list[dict]:
    token_lengths = np.asarray(pc.binary_length(_build_token_bytes(vocabulary)))
    records = []
    for text, packed_ids in zip(texts, _get_encoder(vocabulary, job).encode(texts)):
        ids = np.frombuffer(packed_ids, TOKEN_ID_DTYPE)
        spans = _compute_char_offsets(text, token_lengths[ids]) if offsets else {}
        records.append({"token_ids": packed_ids, "n_tokens": len(ids), **spans})
    return records


def _decode_token_ids(packed_ids: bytes, vocabulary: Vocabulary) -> dict[str, bytes]:
    token_bytes = _build_token_bytes(vocabulary)
    parts = token_bytes.take(
        np.minimum(np.frombuffer(packed_ids, TOKEN_ID_DTYPE), len(token_bytes) - 1)
    )
    return {
        "decoded_bytes": parts.buffers()[2][: parts.total_values_length].to_pybytes()
    }


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary, job: object) -> Encoder:
    """Return an encoder cached per worker and `job`, since other jobs may see different words."""
    # With the default pattern, a match starts at the last character of each whitespace run.
    if vocabulary.pattern == SPLIT_PATTERN:
        return CachedWordEncoder(vocabulary.tokenizer())
    return Encoder(vocabulary.tokenizer())


@lru_cache(maxsize=1)
def _build_token_bytes(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Build the lookup table from token id to raw bytes, with a final entry for unknown ids."""
    token_to_id = vocabulary.tokens()
    table = ["�".encode()] * (max(token_to_id.values()) + 2)
    for token, rank in token_to_id.items():
        table[rank] = token.translate(_CHAR_TO_BYTE).encode("latin-1")
    return pa.array(table, pa.binary())


def _compute_char_offsets(
    text: bytes, token_lengths: np.ndarray
) -> dict[str, np.ndarray]:
    is_char_start = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    cumulative_chars = np.cumsum(is_char_start, dtype=np.int32)
    byte_ends = np.cumsum(token_lengths)
    return {
        "token_starts": cumulative_chars[byte_ends - token_lengths] - 1,
        "token_ends": cumulative_chars[byte_ends - 1],
    }
