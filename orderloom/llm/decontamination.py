"""Finding benchmark items inside documents by MinHash containment search, in built-in functions only.

A document *contains* an item if it has at least ``threshold`` of the item's distinct word shingles.
Ordinary MinHash measures resemblance, which is next to nothing between a short item and a long
document. So the items are partitioned by size, and each partition gets the sketch that containment
needs at that size:

- An item's *signature* is its lowest shingle hashes, a few more than a document may lack at the
  partition's upper size. A containing document must have some of them, so none is ever missed.
- A document's sketch is its hashes up to the *ceiling* of the partitions it is large enough to contain.
  That is a MinHash whose length grows with the document, as containment demands.

Pairs whose sketches meet often enough are verified on their complete sets of shingles.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.expressions import let
from orderloom.llm.runtime import (
    document_key,
    broadcast_or_salted_join,
    unique_column_name,
    text_or_empty,
)
from orderloom.operators import lookup
from orderloom.sources.scratch import intermediates, stage

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MIN_ITEM_WORDS = 3

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_MIN_HASH = -(1 << 63)

# A signature has this many hashes more than may be missing, so one common phrase makes no candidate.
_MIN_SIGNATURE_HITS = 3


class _ItemPartition(NamedTuple):
    """The items of one shingle width whose sizes lie between two powers of two."""

    width: int
    fewest_needed: int
    ceiling: int
    n_signature_hashes: int
    n_shingles: int


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """The ``doc_id``, ``item_id`` and exact ``containment`` of every item found in a document.

    Words are runs of letters and digits in lower case, so layout and punctuation hide nothing. An item
    shorter than a shingle must occur whole. One with a null text or under ``min_item_words`` words is no
    evidence and matches nothing, and neither does a null or empty document. Null ids are returned as
    null, and a repeated row on either side is reported once.
    """
    matches = _find_matches(docs, benchmark, shingle_words, threshold, min_item_words)
    return matches.select(F.col("key.id").alias("doc_id"), "item_id", "containment")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Add ``contaminated``, and the sorted ``item_ids`` and highest ``containment`` of :func:`find_contained_items`.

    A clean document has no items and a containment of 0. Every row is returned, repeated or not.
    """
    key = unique_column_name(docs, "key")
    found = unique_column_name(docs, "found")
    summary = F.struct(
        F.sort_array(F.collect_set("item_id")).alias("ids"),
        F.max("containment").alias("best"),
    )
    matches = _find_matches(docs, benchmark, shingle_words, threshold, min_item_words)
    per_document = matches.groupBy(F.col("key").alias(key)).agg(summary.alias(found))
    flags = {
        "contaminated": F.isnotnull(found),
        "item_ids": F.coalesce(f"{found}.ids", F.array()),
        "containment": F.coalesce(f"{found}.best", F.lit(0.0)),
    }
    return (
        lookup(docs.withColumn(key, document_key()), per_document, key)
        .withColumns(flags)
        .drop(key, found)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """The rows in which :func:`find_contained_items` finds nothing, with their columns unchanged."""
    key = unique_column_name(docs, "key")
    matches = _find_matches(docs, benchmark, shingle_words, threshold, min_item_words)
    return lookup(
        docs.withColumn(key, document_key()),
        matches.select(F.col("key").alias(key)),
        key,
        "left_anti",
    ).drop(key)


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int,
    threshold: float,
    min_words: int,
) -> DataFrame:
    """The verified pairs by document ``key``, staged."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    with intermediates() as scope:
        items = stage(
            _sketch_items(benchmark, shingle_words, threshold, max(min_words, 1))
        )
        partitions = _build_item_partitions(items)
        candidates = stage(_find_candidate_pairs(texts, items, partitions))
        return scope.result(_verify_candidates(texts, candidates, items, partitions))


def _word_hashes() -> Column:
    return F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )


def _shingle_hashes(words: Column, width: Column | int) -> Column:
    starts = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    return F.transform(
        starts, lambda _, index: F.xxhash64(F.slice(words, index + 1, width))
    )


def _min_required_shingles(size: Column, threshold: float) -> Column:
    """How many of ``size`` shingles reach the threshold. The margin keeps 0.8 * 15 from rounding up to 13."""
    return F.greatest(F.ceil(size * threshold - 1e-9), F.lit(1)).cast("int")


def _sketch_items(
    benchmark: DataFrame, shingle_words: int, threshold: float, min_words: int
) -> DataFrame:
    upper_size = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles")))).cast("int")
    signature_length = (
        F.col("upper_size")
        - _min_required_shingles(F.col("upper_size"), threshold)
        + _MIN_SIGNATURE_HITS
    )
    return (
        benchmark.select("item_id", _word_hashes().alias("words"))
        .filter(F.size("words") >= min_words)
        .distinct()
        .withColumn("width", F.least(F.size("words"), F.lit(shingle_words)))
        .select(
            F.struct("item_id", F.xxhash64("words").alias("digest")).alias("item"),
            "width",
            F.sort_array(
                F.array_distinct(_shingle_hashes(F.col("words"), F.col("width")))
            ).alias("shingles"),
        )
        .withColumns(
            {
                "needed": _min_required_shingles(F.size("shingles"), threshold),
                "upper_size": upper_size,
            }
        )
        .withColumn("signature", F.slice("shingles", 1, signature_length))
    )


def _build_item_partitions(items: DataFrame) -> list[_ItemPartition]:
    """At most 31 partitions by size, and one for each length of item below a shingle's."""
    summaries = items.groupBy("width", "upper_size").agg(
        F.min("needed"),
        F.max(F.array_max("signature")),
        F.sum(F.size("signature")),
        F.sum(F.size("shingles")),
    )
    return [_ItemPartition(*row) for row in summaries.drop("upper_size").collect()]


def _document_hashes(partitions: list[_ItemPartition], sketch: bool) -> Column:
    """A document's distinct shingle hashes in every width that items have: all of them, or its ``sketch``."""

    def of_width(words: Column, width: int) -> Column:
        hashes = _shingle_hashes(words, width)
        if not sketch:
            return hashes
        ceilings = (
            F.when(F.size(words) - width + 1 >= p.fewest_needed, p.ceiling)
            for p in partitions
            if p.width == width
        )
        return let(
            F.greatest(F.lit(_MIN_HASH), *ceilings),
            lambda top: F.filter(hashes, lambda value: value <= top),
        )

    widths = sorted({partition.width for partition in partitions})
    if not widths:
        return F.array().cast("array<bigint>")
    return let(
        _word_hashes(),
        lambda words: F.array_distinct(
            F.concat(*(of_width(words, width) for width in widths))
        ),
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, partitions: list[_ItemPartition]
) -> DataFrame:
    """The pairs whose document lacks no more of the item's signature than it may lack of the whole item."""
    hits_needed = F.size("signature") - (F.size("shingles") - F.col("needed"))
    index = items.select(
        F.explode("signature").alias("hash"), "item", hits_needed.alias("hits_needed")
    )
    sketches = texts.select(
        "key", F.explode(_document_hashes(partitions, sketch=True)).alias("hash")
    )
    return (
        broadcast_or_salted_join(
            sketches,
            index,
            "hash",
            4 * sum(partition.n_signature_hashes for partition in partitions),
        )
        .groupBy("key", "item", "hits_needed")
        .count()
        .filter(F.col("count") >= F.col("hits_needed"))
        .select("key", "item")
    )


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    items: DataFrame,
    partitions: list[_ItemPartition],
) -> DataFrame:
    suspects = stage(candidates.select("key").distinct())
    suspect_texts = broadcast_or_salted_join(
        texts, suspects, "key", 2 * suspects.count(), "left_semi"
    ).dropDuplicates(["key"])
    complete = suspect_texts.select(
        "key", _document_hashes(partitions, sketch=False).alias("hashes")
    )
    n_item_values = 4 * sum(partition.n_shingles for partition in partitions)
    shared = F.size(F.array_intersect("hashes", "shingles"))
    return (
        broadcast_or_salted_join(
            candidates,
            items.select("item", "shingles", "needed"),
            "item",
            n_item_values,
        )
        .join(complete, "key")
        .filter(shared >= F.col("needed"))
        .select(
            "key", "item.item_id", (shared / F.size("shingles")).alias("containment")
        )
    )
