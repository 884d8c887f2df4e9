"""Byte-level BPE encoding and decoding with tiktoken, using a local rank file."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.runtime import (
    batched_text_udf,
    prepare_workers,
    valid_utf8_text,
    with_struct_fields,
)

# The pre-tokenization pattern that the rank files were built with. BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_RANK_FILE_BYTES = 64 << 20
PIECE_CHARS = 16_384

# A SPLIT_PATTERN match always ends where whitespace follows non-whitespace, or punctuation follows a letter or digit.
# Only whitespace uses lookahead and there is no lookbehind, so splitting there changes no matches on either side.
_SAFE_BOUNDARY_PATTERN = regex.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[\p{L}\p{N}])[!-/:-@、。，]"
)
_LONG_WHITESPACE_PATTERN = regex.compile(r"(?<!\s)\s{1000,}(?!\S)")


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a rank file, one base64 token and its rank per line, identified by their digest."""

    digest: str
    rank_lines: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read the rank file on the driver; executors receive it by broadcast."""
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(
                f"{path} is larger than a rank file may be ({MAX_RANK_FILE_BYTES} bytes)"
            )
        rank_lines = Path(path).read_bytes()
        return cls(_sha256(rank_lines), rank_lines)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, without a shuffle.

    A null or empty text has no tokens, and special-token strings are encoded as ordinary text. Long
    texts are encoded in chunks of about ``piece_chars`` characters, which does not affect the ids.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: list[str]) -> list[np.ndarray]:
        codec = _get_codec(broadcast_vocab.value)
        return [codec.encode(text, piece_chars) for text in texts]

    ids = batched_text_udf(docs.sparkSession, encode_batch, "array<int>")(
        valid_utf8_text()
    )
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column of raw bytes.

    The column is binary because a slice of ids may end inside a multi-byte character. A null array
    decodes to empty bytes, and an out-of-vocabulary id raises an error.
    """
    prepare_workers(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        codec = _get_codec(broadcast_vocab.value)
        ids = id_lists.flatten().to_numpy()
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [
                codec.decode(ids[start:end])
                for start, end in pairwise([0, *ends.tolist()])
            ],
            pa.binary(),
        )

    return df.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("token_ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Encode and decode in a single UDF, adding the :func:`encode` columns and two SHA-256 digests for verification.

    ``ids_sha256`` hashes the ids as little-endian unsigned 32-bit integers, as data loaders store them.
    ``decoded_sha256`` hashes the decoded bytes, and so equals the digest of the text.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: list[str]) -> Iterator[tuple]:
        codec = _get_codec(broadcast_vocab.value)
        for text in texts:
            ids = codec.encode(text, piece_chars)
            yield ids, len(ids), _sha256(ids.astype("<u4").tobytes()), _sha256(
                codec.decode(ids)
            )

    schema = "token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return with_struct_fields(
        docs,
        batched_text_udf(docs.sparkSession, round_trip_batch, schema)(
            valid_utf8_text()
        ),
    )


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split ``text`` into chunks at the first safe boundary after every ``piece_chars`` characters."""
    start = 0
    while len(text) - start > piece_chars and (
        match := _SAFE_BOUNDARY_PATTERN.search(text, start + max(piece_chars, 1))
    ):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


class _Codec:
    def __init__(self, vocabulary: Vocabulary) -> None:
        lines = (
            line.split() for line in vocabulary.rank_lines.splitlines() if line.strip()
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting = self._encoding(SPLIT_PATTERN)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def encode(self, text: str, piece_chars: int) -> np.ndarray:
        parts = [
            ids
            for chunk in split_at_safe_boundaries(text, piece_chars)
            for ids in self._encode_piece(chunk, piece_chars)
        ]
        return np.concatenate(parts).view(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self._splitting.decode_bytes(ids.tolist())

    def _encode_piece(self, chunk: str, piece_chars: int) -> Iterator[np.ndarray]:
        """Encode a chunk, splitting out long whitespace runs that would overflow tiktoken's regex stack."""
        start = 0
        if len(chunk) > 2 * piece_chars:
            for match in _LONG_WHITESPACE_PATTERN.finditer(chunk):
                yield self._splitting.encode_to_numpy(
                    chunk[start : match.start()], disallowed_special=()
                )
                yield self._whole.encode_to_numpy(match[0], disallowed_special=())
                start = match.end()
        yield self._splitting.encode_to_numpy(chunk[start:], disallowed_special=())


@lru_cache(maxsize=2)
def _get_codec(vocabulary: Vocabulary) -> _Codec:
    return _Codec(vocabulary)
