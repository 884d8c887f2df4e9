"""Test suffix arrays against a naive sort, and span removal against brute-force window counts."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries, repeated_spans
from orderloom.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    prose,
    with_clashing_columns,
)
from tests.support import tuples


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 2, 3, 70_000]), max_size=30), st.integers(1, 5))
def test_suffix_array_and_lcp_match_reference(pattern, repeats):
    symbols = [*pattern * repeats, 0]
    suffixes = suffix_array(np.array(symbols))
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    predecessors, lcp_lengths = permuted_lcp(np.array(symbols), suffixes)
    for prev_start, start in zip(suffixes, suffixes[1:], strict=False):
        assert (predecessors[start], lcp_lengths[start]) == (
            prev_start,
            len(os.path.commonprefix([symbols[prev_start:], symbols[start:]])),
        )


def assert_matches_reference(
    session, rows: list[tuple], min_bytes: int, **options
) -> None:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + min_bytes]
        for text in texts
        for pos in range(len(text) - min_bytes + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for pos in range(len(text) - min_bytes + 1):
            if counts[text[pos : pos + min_bytes]] > 1:
                mask[pos : pos + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        expected.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(text, mask, strict=True)
                    if not is_repeated
                ),
                "mine",
            )
        )
    result_df = repeated_spans.remove_repeated_spans(
        with_clashing_columns(create_documents_df(session, rows)), min_bytes, **options
    )
    assert sort_rows(
        tuples(result_df, "doc_id", "removed_spans", "kept_bytes", "runs")
    ) == sort_rows(expected)


def test_removes_only_repeats_of_at_least_400_bytes(session):
    passage = prose("shared", 200)
    long_text = prose("long", 12_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, "a" * 400),
        (5, "b" * 401),
        (6, "é" * 900 + prose(6, 80)),
    ]
    rows += [
        (7, f"({passage[:400]})"),
        (8, f"[{passage[:400]}]"),
        (9, f"({passage[500:899]})"),
        (10, f"[{passage[500:899]}]"),
    ]
    rows += [(11, prose(11, 90))] * 2 + [
        (11, prose(12, 90)),
        (None, prose(13, 90)),
        (None, prose(13, 95)),
    ]
    rows += [
        (14, long_text),
        (15, long_text[32_500:33_100]),
        (16, long_text[1_000:1_300]),
        (17, long_text[1_300:1_600]),
    ]
    assert_matches_reference(session, rows, 400, shard_bytes=3_000)


def test_resplitting_high_frequency_passage_loses_no_spans(session):
    rng = random.Random(0)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    passage = prose("crowded", 20)
    rows = [
        (
            doc_id,
            generate_noise()
            + passage[rng.randint(0, 20) : rng.randint(45, 75)]
            + generate_noise(),
        )
        for doc_id in range(200)
    ]
    assert_matches_reference(
        session, [*rows, rows[0]], 48, shard_bytes=2_000, crowded_from=3
    )


def test_query_measures_spans_in_bytes_and_reports_input_length(session, tmp_path):
    # Both synthetic passages have 60 words, but one is 599 bytes and the other 299.
    long_text, short_text = (
        " ".join(f"{stem}{i:02}" for i in range(60)) for stem in ("passage", "ab")
    )
    rows = [
        (1, f"é({long_text})"),
        (2, f"[{long_text}]"),
        (3, f"({short_text})"),
        (4, f"[{short_text}]"),
        (5, long_text.upper()),
        (6, None),
    ]
    create_documents_df(session, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (1, 603, 599, 1, "é()"),
        (2, 601, 599, 1, "[]"),
        (3, 301, 0, 0, f"({short_text})"),
        (4, 301, 0, 0, f"[{short_text}]"),
        (5, 599, 0, 0, long_text.upper()),
        (6, 0, 0, 0, ""),
    ]
    result_df = queries.cut_repeated_spans(session, str(tmp_path))
    assert sorted(
        tuples(result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    ) == [
        (*counts, sha256(retained_text.encode()).hexdigest())
        for *counts, retained_text in expected
    ]


def test_handles_empty_input(session):
    assert_matches_reference(session, [], 400)


def test_rejects_min_bytes_below_anchor_size(session):
    with pytest.raises(ValueError, match="at least 8"):
        repeated_spans.remove_repeated_spans(
            create_documents_df(session, []), min_bytes=7
        )
