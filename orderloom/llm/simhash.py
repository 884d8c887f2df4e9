"""Near-duplicate detection using SimHash and an exact Hamming distance search over vantage-point trees.

The top levels of each tree are built from a sample and partition the distinct fingerprints into shards.
Each fingerprint is indexed in one shard and replicated as a query to shards whose boundary it is near.
A task builds the rest of the tree over a shard's indexed points and streams the queries through it.

Two fingerprints within 3 bits differ by at most 1 bit in one of their halves. So there is one tree
per half, and a query crosses only the boundaries it is adjacent to: about a quarter of them, compared
with more than half for a single tree over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import concat_ranges
from orderloom.llm.runtime import (
    utf8_bytes,
    document_key,
    group_sorted_batches,
    batched_text_udf,
    prepare_workers,
    unique_column_name,
)
from orderloom.llm.vantage_tree import ALL_BITS, BitField, VantageTree
from orderloom.operators import connected_components, lookup
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import intermediates, stage

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SHARD_SIZE = 8_192

# Caps the sample (4 million values) and the broadcast routing trees. Beyond this limit, shards grow instead.
MAX_SHARDS = 1 << 16

_SEED = 42
_SAMPLES_PER_SHARD = 64
_LEAF_SIZE = 32
_QUERY_BATCH_SIZE = 2_048
_LEAF_BATCH_SIZE = 1 << 15
_SHINGLE_BATCH_SIZE = 1 << 16

PairBatches = Iterator[np.ndarray]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit fingerprint whose bits are set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(width)
            ),
            strict=False,
        )
        digests = b"".join(
            [
                xxhash.xxh64_digest(shingle, _SEED)
                for shingle in map(b" ".join, shingles)
            ]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_bits`` of each other.
    Null and empty texts form one group. Duplicate input rows are preserved, and ``component_id`` is
    null only if every id in the group is null.
    """
    doc_fingerprints, groups = _cluster_documents(
        docs, shingle_words, max_bits, shard_size
    )
    return lookup(doc_fingerprints, groups, "fingerprint", "inner").select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with its columns unchanged.

    The row with the lowest id is kept, with nulls last. Ties on both id and text are broken arbitrarily.
    """
    key_col = unique_column_name(docs, "key")
    with intermediates() as scope:
        groups = _cluster_documents(docs, shingle_words, max_bits, shard_size)[1]
        canonical_keys = scope.result(
            groups.select(F.col("first").alias(key_col)).distinct()
        )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return all non-null ``fingerprint`` pairs ``a < b`` with a Hamming ``distance`` of at most ``max_bits``."""
    distinct_fingerprints = stage(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    pairs = _search_pairs(
        distinct_fingerprints, max_bits, shard_size, lambda found: found
    )
    ordered_pairs = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return ordered_pairs.withColumn(
        "distance", F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_bits: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``key`` and ``fingerprint``, and each fingerprint's canonical document key (``first``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = batched_text_udf(
        docs.sparkSession,
        lambda texts: [simhash(text, shingle_words) for text in texts],
        "bigint",
    )
    doc_fingerprints = stage(
        docs.select(
            document_key().alias("key"), simhash_udf(utf8_bytes()).alias("fingerprint")
        )
    )
    with intermediates() as scope:
        distinct_fingerprints = stage(
            doc_fingerprints.groupBy("fingerprint").agg(_min_key_nulls_last("key"))
        )
        components = connected_components(
            _search_pairs(
                distinct_fingerprints.select("fingerprint"),
                max_bits,
                shard_size,
                _reduce_to_spanning_forest,
            )
        )
        clustered = stage(
            components.withColumnRenamed("node", "fingerprint").join(
                distinct_fingerprints, "fingerprint"
            )
        )
        canonical_keys = lookup(
            clustered.drop("first"),
            clustered.groupBy("component").agg(_min_key_nulls_last("first")),
            "component",
        )
        singletons = distinct_fingerprints.join(clustered, "fingerprint", "left_anti")
        return doc_fingerprints, scope.result(
            singletons.unionByName(canonical_keys.drop("component"))
        )


def _min_key_nulls_last(key_col: str) -> Column:
    return F.min(F.struct(F.isnull(f"{key_col}.id"), F.col(key_col).alias("key")))[
        "key"
    ].alias("first")


def _fields(max_bits: int) -> list[list[BitField]]:
    """Return the bit fields each tree splits on: its own bit range, then the full fingerprint to break ties.

    With more than ``max_bits / 2`` fields, a close pair differs by at most 1 bit in one of them.
    """
    if not 0 <= max_bits <= 64:
        raise ValueError("max_bits must be from 0 to 64")
    n_fields = max_bits // 2 + 1
    bit_ranges = pairwise(64 * i // n_fields for i in range(n_fields + 1))
    return [
        [
            BitField((1 << high) - (1 << low), min(max_bits, 1)),
            BitField(ALL_BITS, max_bits),
        ]
        for low, high in bit_ranges
    ]


def _search_pairs(
    distinct_fingerprints: DataFrame,
    max_bits: int,
    shard_size: int,
    reduce_pairs: Callable[[PairBatches], PairBatches],
) -> DataFrame:
    """Find close pairs ``(a, b)`` among the staged ``distinct_fingerprints``, applying ``reduce_pairs`` per shard."""
    spark = distinct_fingerprints.sparkSession
    prepare_workers(spark)
    fields_per_tree = _fields(max_bits)
    sample = _sample_fingerprints(distinct_fingerprints, shard_size)
    routing_trees = spark.sparkContext.broadcast(
        [
            VantageTree.build(sample, fields, min(_SAMPLES_PER_SHARD, shard_size))
            for fields in fields_per_tree
        ]
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy().view(np.uint64)
            for tree_idx, tree in enumerate(routing_trees.value):
                point_indices, leaves = tree.within_reach(points)
                primary_leaves = tree.home(points)[point_indices]
                routes = {
                    "shard": leaves * len(fields_per_tree) + tree_idx,
                    "visitor": leaves != primary_leaves,
                    "point": points[point_indices].view(np.int64),
                }
                # A cross-shard pair only needs to be compared in one of its two shards.
                yield pa.record_batch(routes).filter(leaves >= primary_leaves)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in group_sorted_batches("shard", batches):
            for pairs in reduce_pairs(
                _search_shard(
                    shard_batches, fields_per_tree[shard_id % len(fields_per_tree)]
                )
            ):
                yield pa.record_batch(list(pairs.view(np.int64)), ["a", "b"])

    # These rows are small but expensive to search, so fix the partition count to stop AQE coalescing by size.
    return (
        distinct_fingerprints.mapInArrow(
            route_to_shards, "shard int, visitor boolean, point bigint"
        )
        .repartition(get_shuffle_partitions(spark), "shard")
        .sortWithinPartitions("shard", "visitor", "point")
        .mapInArrow(search_partition, "a bigint, b bigint")
    )


def _sample_fingerprints(
    distinct_fingerprints: DataFrame, shard_size: int
) -> np.ndarray:
    n_points = max(distinct_fingerprints.count(), 1)
    sample_size = _SAMPLES_PER_SHARD * min(n_points / shard_size, MAX_SHARDS)
    sample = distinct_fingerprints.sample(
        min(1.0, sample_size / n_points), seed=0
    ).toArrow()
    return np.sort(sample["fingerprint"].to_numpy()).view(np.uint64)


def _search_shard(
    batches: Iterator[pa.RecordBatch], fields: list[BitField]
) -> PairBatches:
    """Yield a shard's close pairs. Its own points must come first and are buffered; replicas are only streamed."""
    local_points, index = [], None
    for batch in batches:
        points = batch["point"].to_numpy().view(np.uint64)
        is_replica = batch["visitor"].to_numpy(zero_copy_only=False)
        local_points.append(points[~is_replica])
        if is_replica.any():
            index = index or _ShardIndex(np.concatenate(local_points), fields)
            yield from index.partners(points[is_replica])
    index = index or _ShardIndex(np.concatenate(local_points), fields)
    for pairs in index.partners(index.points):
        yield pairs[:, pairs[0] < pairs[1]]


class _ShardIndex:
    """A vantage-point tree index over a shard's own points, which are stored in leaf order."""

    def __init__(self, points: np.ndarray, fields: list[BitField]) -> None:
        self.tree = VantageTree.build(points, fields, _LEAF_SIZE)
        self.max_bits = fields[-1].reach
        leaves = self.tree.home(points)
        self.points = points[np.argsort(leaves, kind="stable")]
        self.sizes = np.bincount(leaves, minlength=1)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def partners(self, queries: np.ndarray) -> PairBatches:
        for query_batch in np.split(
            queries, range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
        ):
            query_indices, leaves = self.tree.within_reach(query_batch)
            for start in range(0, len(query_indices), _LEAF_BATCH_SIZE):
                chunk = slice(start, start + _LEAF_BATCH_SIZE)
                sizes = self.sizes[leaves[chunk]]
                query_points = query_batch[query_indices[chunk]].repeat(sizes)
                candidates = self.points[
                    concat_ranges(self.starts[leaves[chunk]], sizes)
                ]
                is_close = np.bitwise_count(query_points ^ candidates) <= self.max_bits
                yield np.stack([query_points[is_close], candidates[is_close]])


def _reduce_to_spanning_forest(
    found: PairBatches, backlog: int = 1 << 20
) -> PairBatches:
    """Reduce pairs to at most one edge per point, preserving connectivity; dense groups have far more pairs."""
    buffer: list[np.ndarray] = []
    for pairs in found:
        buffer.append(pairs)
        if sum(batch.shape[1] for batch in buffer[1:]) > backlog:
            buffer = [_links_to_roots(np.concatenate(buffer, axis=1))]
            if buffer[0].shape[1] > backlog:
                yield buffer.pop()
    if buffer:
        yield _links_to_roots(np.concatenate(buffer, axis=1))


def _links_to_roots(pairs: np.ndarray) -> np.ndarray:
    points, endpoints = np.unique(pairs, return_inverse=True)
    parents = np.arange(len(points))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    edges = np.stack([points, points[parents]])
    return edges[:, edges[0] != edges[1]]
