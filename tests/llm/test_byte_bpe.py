"""Test byte-level BPE against a reference implementation and check that round trips are lossless."""

import base64
import hashlib
import random
import struct
from itertools import pairwise

import pytest
import regex

from orderloom.llm import byte_bpe
from orderloom.llm.queries import read_vocabulary
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    prose,
    with_clashing_columns,
)
from tests.support import create_df, tuples

TEXTS = [
    None,
    "",
    " ",
    "It's 2024,  isn't it?\n\n  Yes\t",
    "<|endoftext|>",
    "naïve 📦 日本語、です。\x00\x1c x",
    prose(0, 300),
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def reference_token_ids(text: str, ranks: dict[bytes, int]) -> list[int]:
    ids = []
    for match in regex.findall(byte_bpe.SPLIT_PATTERN, text):
        parts = [bytes([byte]) for byte in match.encode()]
        while merges := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            pos = min(merges)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        ids += map(ranks.get, parts)
    return ids


def test_splitting_at_safe_boundaries_preserves_pretokenization():
    rng = random.Random(0)
    for _ in range(3_000):
        text = "".join(rng.choices([*"as't1é日 \n\t.,!、。 \x1ć", "  ", "'ll"], k=14))
        chunks = list(byte_bpe.split_at_safe_boundaries(text, rng.randint(1, 3)))
        matches = [
            match
            for chunk in chunks
            for match in regex.findall(byte_bpe.SPLIT_PATTERN, chunk)
        ]
        assert matches == regex.findall(byte_bpe.SPLIT_PATTERN, text)
    assert len(list(byte_bpe.split_at_safe_boundaries("日本語。" * 1_000, 100))) > 30


def test_token_ids_and_digests_match_reference(session, vocabulary):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.rank_lines.splitlines())
    }
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "x")]
    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(text or "", ranks)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        )
        expected.append((doc_id, ids, len(ids), *digests, "mine"))
    result_df = byte_bpe.round_trip(
        with_clashing_columns(create_documents_df(session, rows)),
        vocabulary,
        piece_chars=7,
    )
    assert sort_rows(
        tuples(
            result_df,
            "doc_id",
            "token_ids",
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
            "record",
        )
    ) == sort_rows(expected)


def test_round_trip_is_lossless_for_very_long_texts(session, vocabulary):
    texts = [
        prose(1, 3_000) * 100,
        "a" + " " * 1_500_000 + "b" + "\n" * 1_200_000,
        "x" * 100_000,
    ]
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(
            create_documents_df(session, list(enumerate(texts))), vocabulary
        ),
        vocabulary,
    )
    assert (
        tuples(decoded_df.selectExpr("decoded = CAST(text AS BINARY) AS same"))
        == [(True,)] * 3
    )


def test_chunking_long_whitespace_runs_preserves_token_ids(session, vocabulary):
    docs_df = create_documents_df(
        session, [(1, "a" + " \n" * 900 + " b" + "\n" * 1_501 + "c" + "\n" * 1_500)]
    )
    assert tuples(byte_bpe.encode(docs_df, vocabulary, piece_chars=50)) == tuples(
        byte_bpe.encode(docs_df, vocabulary)
    )


def test_decode_returns_raw_bytes_for_partial_characters(session, vocabulary):
    ((ids,),) = tuples(
        byte_bpe.encode(create_documents_df(session, [(1, "📦")]), vocabulary),
        "token_ids",
    )
    partial_ids_df = create_df(
        session, "token_ids array<int>", [(ids[:1],), (None,), (ids[1:],)]
    )
    first, empty, rest = (
        decoded
        for (decoded,) in tuples(byte_bpe.decode(partial_ids_df, vocabulary), "decoded")
    )
    assert first and rest and empty == b"" and first + rest == "📦".encode()


def test_handles_empty_input(session, vocabulary):
    assert byte_bpe.decode(
        byte_bpe.encode(create_documents_df(session, []), vocabulary), vocabulary
    ).isEmpty()
