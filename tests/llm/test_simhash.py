"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from orderloom.llm import simhash
from orderloom.llm.vantage_tree import ALL_BITS, BitField, VantageTree
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    prose,
    with_clashing_columns,
)
from tests.support import create_df, tuples


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_points(seed: int) -> list[int]:
    """Generate 64-bit fingerprints: random walks, a cluster varying only in the upper half, and random points."""
    rng = random.Random(seed)
    points = {rng.getrandbits(64) for _ in range(300)} | {
        rng.getrandbits(9) << 40 for _ in range(200)
    }
    for _ in range(40):
        point = rng.getrandbits(64)
        for _ in range(15):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            points.add(point)
    return sorted(points)


def build_corpus() -> list[tuple]:
    words = prose("base", 600).split()
    near_duplicates = [
        (10 + i, " ".join([*words[: 20 * i], "changed", *words[20 * i + 1 :]]))
        for i in range(25)
    ]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "One"),
        (5, "ONE"),
        (6, "É é x y"),
        (7, prose("long", 70_000)),
    ]
    duplicates = [
        (50, prose(1, 40)),
        (50, prose(1, 40)),
        (None, prose(1, 40)),
        (50, prose(2, 40)),
        (None, prose(3, 40)),
    ]
    return [
        *edge_cases,
        *near_duplicates,
        *duplicates,
        *((100 + i, prose(100 + i, 30)) for i in range(40)),
    ]


def reference_groups(rows: list[tuple]) -> list[list[tuple]]:
    groups: list[list[tuple]] = []
    for doc_id, text in rows:
        fingerprint = reference_simhash(text)
        connected = [
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= 3 for *_, other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            sum(connected, [(doc_id, text, fingerprint)])
        ]
    return [
        sorted(group, key=lambda member: (member[0] is None, member[0]))
        for group in groups
    ]


@pytest.mark.parametrize("max_bits", [3, 6])
def test_close_pairs_match_brute_force_across_shards(session, max_bits):
    points = generate_clustered_points(max_bits)
    signed = np.array(points, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        session,
        "fingerprint bigint",
        [(value,) for value in [*signed, *signed[:9], None]],
    )
    expected = [
        (a, b, hamming_distance)
        for a, b in combinations(sorted(signed), 2)
        if (hamming_distance := ((a ^ b) & ALL_BITS).bit_count()) <= max_bits
    ]
    assert (
        sorted(
            tuples(simhash.find_close_pairs(fingerprints_df, max_bits, shard_size=70))
        )
        == expected
    )


def test_vantage_tree_prunes_most_leaves():
    points = np.random.default_rng(0).integers(1 << 64, size=20_000, dtype=np.uint64)
    tree = VantageTree.build(points, [BitField((1 << 32) - 1, 1)], leaf_size=32)
    leaf_sizes = np.bincount(tree.home(points))
    assert leaf_sizes.max() <= 32
    assert leaf_sizes[tree.within_reach(points)[1]].sum() < 0.02 * len(points) ** 2


def test_groups_match_transitive_closure(session):
    rows = build_corpus()
    result_df = simhash.find_near_duplicate_groups(
        with_clashing_columns(create_documents_df(session, rows)), shard_size=8
    )
    groups = reference_groups(rows)
    assert max(len({fingerprint for *_, fingerprint in group}) for group in groups) > 3
    expected = [
        (doc_id, fingerprint, group[0][0])
        for group in groups
        for doc_id, _, fingerprint in group
    ]
    assert sort_rows(
        [
            (doc_id, fingerprint & ALL_BITS, component_id)
            for doc_id, fingerprint, component_id in tuples(result_df)
        ]
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(session):
    docs_df = with_clashing_columns(create_documents_df(session, build_corpus()))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(tuples(deduplicated_df, "doc_id", "text", "key")) == sort_rows(
        [(*group[0][:2], "mine") for group in reference_groups(build_corpus())]
    )


def test_empty_input_returns_no_groups(session):
    groups_df = simhash.find_near_duplicate_groups(create_documents_df(session, []))
    assert (
        groups_df.columns == ["doc_id", "fingerprint", "component_id"]
        and groups_df.isEmpty()
    )
