"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using sharded suffix arrays.

A *window* is any ``min_bytes`` consecutive bytes of a text. Its *anchor* (minimizer) is the minimum hash
of its fixed-length substrings, so identical windows always have the same anchor. Consecutive windows
with the same anchor form a *segment*, and each window belongs to exactly one segment.

Segments are partitioned by anchor, which puts all occurrences of a window in the same suffix array.
A segment whose anchor occurs only once cannot contain a repeat and is filtered out, and identical
segments are deduplicated before their bytes are shuffled. A passage shared by many documents can make
an anchor too skewed for one shard; its segments are then split recursively using longer anchors, up to
the full window length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import compute_offsets, find_run_starts, splitmix64
from orderloom.llm.runtime import (
    utf8_bytes,
    document_key,
    prepare_workers,
    short_lived_shuffles,
    unique_column_name,
    with_struct_fields,
)
from orderloom.llm.suffix_array import permuted_lcp, suffix_array
from orderloom.operators import HotKeys, hot_keys, lookup
from orderloom.sources.scratch import intermediates, stage

MIN_BYTES = 400

_WORD_BYTES = 8
_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 15
_SEPARATOR = 1
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_SPANS_DDL = "array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = 1 << 20,
    crowded_from: int = 512,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text without those spans.

    A byte is removed if it lies in a ``min_bytes`` window that also occurs elsewhere in the input, in
    the same document or another. All occurrences are removed, including overlapping ones, and matches
    never cross document boundaries. Spans are maximal and use zero-based byte offsets, so they may
    split a multi-byte character.

    Nothing is removed from texts that are null, empty or shorter than ``min_bytes``. Rows with the same
    text count as repeats regardless of their ids. ``shard_bytes`` is the target input size of one
    suffix array, and an anchor with at least ``crowded_from`` distinct segments is treated as skewed
    and split further; neither affects the result.
    """
    if min_bytes < _WORD_BYTES or crowded_from < 2:
        raise ValueError(
            f"min_bytes must be at least {_WORD_BYTES}, and crowded_from at least 2"
        )
    prepare_workers(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), utf8_bytes().alias("data"))
    with short_lived_shuffles(docs.sparkSession):
        repeated_windows = _find_repeated_windows(
            texts, min_bytes, _anchor_lengths(min_bytes), shard_bytes, crowded_from
        )

    def remove_spans_batch(data: pa.Array, window_runs: pa.Array) -> pa.Array:
        results = [
            _remove_spans(*row, min_bytes)
            for row in zip(data.to_pylist(), window_runs.to_pylist(), strict=True)
        ]
        return pa.array(
            results,
            pa.struct(
                [("removed_spans", _SPANS_ARROW_TYPE), ("kept_bytes", pa.binary())]
            ),
        )

    key_col = unique_column_name(docs, "key")
    runs_col = unique_column_name(docs, "runs")
    joined = lookup(
        docs.withColumn(key_col, document_key()),
        repeated_windows.toDF(key_col, runs_col),
        key_col,
    )
    result = F.arrow_udf(
        remove_spans_batch, f"removed_spans {_SPANS_DDL}, kept_bytes binary"
    ).asNondeterministic()(utf8_bytes(), runs_col)
    return with_struct_fields(joined, result).drop(key_col, runs_col)


def _anchor_lengths(window_size: int) -> list[int]:
    """Return anchor lengths from a third of the window to all of it, with about 16x fewer candidates per step."""
    lengths = [max(_WORD_BYTES, window_size // 3)]
    while lengths[-1] < window_size:
        lengths.append(window_size - (window_size - lengths[-1]) // 16)
    return lengths


def _find_repeated_windows(
    texts: DataFrame,
    window_size: int,
    anchor_lengths: list[int],
    shard_bytes: int,
    crowded_from: int,
) -> DataFrame:
    """Return a staged DataFrame with the ``runs`` of repeated-window start offsets for each ``key`` that has any."""
    anchor_length, *remaining_lengths = anchor_lengths
    with intermediates() as scope:
        occurrences, hot_anchors, hot_segments = _find_shared_segments(
            texts, window_size, anchor_length
        )
        distinct_segments = _deduplicate_segments(
            occurrences, hot_anchors, crowded_from if remaining_lengths else None
        )
        segments = stage(
            _attach_segment_data(distinct_segments.filter("kind != 'copied'"), texts),
            "kind",
        )
        all_windows = F.array(
            F.struct(
                F.lit(0).alias("start"),
                (F.col("length") - window_size + 1).alias("end"),
            )
        )
        runs = _search_shards(
            segments.filter("kind = 'plain'"), window_size, shard_bytes
        ).union(
            distinct_segments.filter("kind = 'copied'").select(
                "anchor", "digest", all_windows
            )
        )

        skewed_segments = segments.filter("kind = 'crowded'")
        if not skewed_segments.isEmpty():
            # Two copies are enough for the recursive call to detect a duplicated segment.
            copies = F.explode(
                F.array_repeat("data", F.when(F.col("copied"), 2).otherwise(1))
            ).alias("data")
            skewed_texts = skewed_segments.select(
                F.struct("anchor", "digest").alias("key"), copies
            )
            skewed_runs = _find_repeated_windows(
                skewed_texts, window_size, remaining_lengths, shard_bytes, crowded_from
            )
            runs = runs.unionByName(skewed_runs.select("key.*", "runs"))

        absolute_run = F.struct(
            *(
                (F.col(f"run.{bound}") + F.col("start")).alias(bound)
                for bound in ("start", "end")
            )
        )
        occurrence_runs = lookup(
            occurrences, runs, ["anchor", "digest"], "inner", hot_segments
        ).withColumn("run", F.explode("runs"))
        return scope.result(
            occurrence_runs.groupBy("key").agg(
                F.collect_set(absolute_run).alias("runs")
            )
        )


def _find_shared_segments(
    texts: DataFrame, window_size: int, anchor_length: int
) -> tuple[DataFrame, HotKeys, HotKeys]:
    """Return the staged occurrences of segments whose anchor repeats, plus the hot anchor and segment keys."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments_per_text = [
                _split_into_segments(data, window_size, anchor_length)
                for data in batch["data"].to_pylist()
            ]
            if segments_per_text:
                anchor, digest, start, length, periodic = np.concatenate(
                    segments_per_text, axis=1
                )
                key = batch["key"].take(
                    np.repeat(
                        np.arange(len(segments_per_text)),
                        [part.shape[1] for part in segments_per_text],
                    )
                )
                columns = [
                    key,
                    anchor,
                    digest,
                    start.astype(np.int32),
                    length.astype(np.int32),
                    periodic > 0,
                ]
                yield pa.record_batch(
                    columns, ["key", "anchor", "digest", "start", "length", "periodic"]
                )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, anchor long, digest long, start int, length int, periodic boolean"
    with intermediates() as scope:
        occurrences = stage(texts.mapInArrow(extract_segments, schema))
        is_repeated = (F.count("*") > 1) | F.bool_or("periodic")
        shared_anchors = (
            occurrences.groupBy("anchor")
            .agg(is_repeated.alias("again"))
            .filter("again")
        )
        hot_anchors, hot_segments = hot_keys(
            occurrences, "anchor", ["anchor", "digest"]
        )
        shared_occurrences = scope.result(
            lookup(
                occurrences.drop("periodic"),
                shared_anchors,
                "anchor",
                "left_semi",
                hot_anchors,
            )
        )
    return shared_occurrences, hot_anchors, hot_segments


def _split_into_segments(
    data: bytes, window_size: int, anchor_length: int
) -> np.ndarray:
    """Return the anchors, digests, start offsets, lengths and periodic flags of a text's segments.

    A segment has at most ``window_size`` windows, so they all overlap in a common substring. Two of them
    can be equal only if that substring occurs again later in the segment, which marks it as periodic.
    """
    parts = [np.zeros((5, 0), np.int64)]
    for chunk_offset in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        chunk = data[chunk_offset : chunk_offset + _WINDOW_BATCH_SIZE + window_size - 1]
        anchors = _sliding_minima(
            _rolling_hashes(chunk, anchor_length), window_size - anchor_length + 1
        )
        run_starts = find_run_starts(anchors).tolist()
        starts = [
            pos
            for run in zip(run_starts, [*run_starts[1:], len(anchors)], strict=True)
            for pos in range(*run, window_size)
        ]
        ends = [pos + window_size - 1 for pos in [*starts[1:], len(anchors)]]
        segments = [chunk[start:end] for start, end in zip(starts, ends, strict=True)]
        digests = list(map(xxhash.xxh3_64_intdigest, segments))
        periodic = [
            segment.find(segment[-window_size:window_size], 1 - window_size) >= 0
            for segment in segments
        ]
        part = np.array(
            [anchors[starts], digests, starts, ends, periodic], np.uint64
        ).view(np.int64)
        part[3] -= part[2]
        part[2] += chunk_offset
        parts.append(part)
    return np.concatenate(parts, axis=1)


def _rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring, starting from 8-byte words and doubling the width at each step."""
    hashes = splitmix64(
        np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1).copy()
    )
    covered = _WORD_BYTES
    while covered < length:
        step = min(covered, length - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + hashes[step:]
        )
        covered += step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _deduplicate_segments(
    occurrences: DataFrame, hot_anchors: HotKeys, crowded_from: int | None
) -> DataFrame:
    """Stage one occurrence per distinct segment, with a ``copied`` flag for duplicates and its anchor's ``kind``.

    If all of an anchor's segments are duplicated, all of their windows repeat and no search is needed.
    """
    first_occurrence = F.min(F.struct("key", "start", "length")).alias("source")
    distinct_segments = stage(
        occurrences.groupBy("anchor", "digest").agg(
            (F.count("*") > 1).alias("copied"), first_occurrence
        )
    )
    is_skewed = F.count("*") >= crowded_from if crowded_from else F.lit(False)
    kind = (
        F.when(F.bool_and("copied"), "copied")
        .when(is_skewed, "crowded")
        .otherwise("plain")
    )
    anchor_kinds = distinct_segments.groupBy("anchor").agg(kind.alias("kind"))
    return stage(
        lookup(distinct_segments, anchor_kinds, "anchor", hot=hot_anchors)
        .select("*", "source.*")
        .drop("source")
    )


def _attach_segment_data(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its text, grouping by key first so that each text is joined only once."""
    segments_by_key = segments.groupBy("key").agg(
        F.collect_list(F.struct(*segments.drop("key").columns)).alias("segments")
    )
    segments_with_data = F.transform(
        "segments",
        lambda segment: segment.withField(
            "data", F.substr("data", segment.start + 1, segment.length)
        ),
    )
    return (
        texts.dropDuplicates(["key"])
        .join(segments_by_key, "key")
        .select(F.inline(segments_with_data))
        .drop("start", "length")
    )


def _search_shards(
    segments: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for shard in _iter_shards(rows, shard_bytes):
            anchors, digests, is_duplicated, data = zip(*shard, strict=True)
            keys = [pa.array(column, pa.int64()) for column in (anchors, digests)]
            yield pa.record_batch(
                [*keys, _find_repeats_in_shard(data, is_duplicated, window_size)],
                ["anchor", "digest", "runs"],
            )

    return (
        segments.select("anchor", "digest", "copied", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, f"anchor long, digest long, runs {_SPANS_DDL}")
        .filter(F.size("runs") > 0)
    )


def _iter_shards(rows: Iterable[tuple], shard_bytes: int) -> Iterator[list[tuple]]:
    """Split rows sorted by anchor into shards, keeping all rows of an anchor in the same shard."""
    shard, size = [], 0
    for _, anchor_rows in groupby(rows, key=lambda row: row[0]):
        for row in anchor_rows:
            shard.append(row)
            size += len(row[-1])
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _find_repeats_in_shard(
    segments: tuple[bytes, ...], is_duplicated: tuple[bool, ...], window_size: int
) -> pa.Array:
    """Return each segment's runs of repeated-window start offsets, using the LCP of adjacent sorted suffixes."""
    segment_offsets = compute_offsets(segments) + np.arange(len(segments) + 1)
    text = (
        np.frombuffer(b"\0".join([*segments, b"\0"]), np.uint8).astype(np.uint16)
        + _SEPARATOR
        + 1
    )
    text[segment_offsets[1:] - 1], text[-1] = _SEPARATOR, 0

    predecessors, lcp = permuted_lcp(text, suffix_array(text))
    is_repeated = lcp >= window_size
    is_repeated[predecessors[is_repeated]] = True

    sizes = np.diff(segment_offsets)
    is_window_start = np.arange(len(text) - 1) + window_size < np.repeat(
        segment_offsets[1:], sizes
    )
    boundaries = np.flatnonzero(
        np.diff(
            (is_repeated[:-1] | np.repeat(is_duplicated, sizes)) & is_window_start,
            prepend=False,
        )
    )
    list_offsets = np.searchsorted(boundaries[::2], segment_offsets)
    starts, ends = (
        boundaries.reshape(-1, 2).T
        - np.repeat(segment_offsets[:-1], np.diff(list_offsets))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32),
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
    )


def _remove_spans(
    data: bytes, window_runs: list[dict] | None, window_size: int
) -> tuple[list[tuple[int, int]], bytes]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted(
        (run["start"], run["end"] + window_size - 1) for run in window_runs or ()
    ):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
    return spans, b"".join(
        data[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
