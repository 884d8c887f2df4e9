"""Compression-based language identification: pick the language whose PPM model encodes a text in the fewest bits.

Each language has a tree of byte contexts of up to ``order`` bytes. A byte is encoded in the longest
context in which it was observed, after escaping from every longer one. Escapes follow method C with full
exclusion (Moffat, "Implementing the PPM data compression scheme", 1990). Counts are frozen after
training, so all edge and escape costs can be precomputed.

A byte *n-gram* is packed into one integer: a leading 1 as a length marker, then its bytes in order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import find, compute_offsets, segment_sums
from orderloom.llm.runtime import (
    batch_by_size,
    utf8_bytes,
    batched_text_udf,
    prepare_workers,
    text_or_empty,
    with_struct_fields,
)
from orderloom.sources.scratch import intermediates, stage

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 1_000

_ALPHABET_SIZE = 256
_EMPTY_NGRAM = 1
_NGRAM_LENGTH_MARKERS = 1 << 8 * np.arange(MAX_ORDER + 2, dtype=np.int64)
_BATCH_BYTES = 2 << 20


class ContextTree(NamedTuple):
    """PPM model for one language: sorted edges (context plus next byte) and contexts, with their costs in bits."""

    edges: np.ndarray
    edge_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, edges: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from edge counts. ``edges`` must be sorted and include every suffix of every edge."""
        contexts, context_index, n_symbols = np.unique(
            edges >> 8, return_inverse=True, return_counts=True
        )
        mass = np.bincount(context_index, counts) + n_symbols

        # An escape excludes the bytes seen in this context, raising the probability of the rest in the backoff context.
        # The empty context backs off to a uniform distribution over all bytes.
        is_root = contexts == _EMPTY_NGRAM
        backoff_mass = np.where(
            is_root, _ALPHABET_SIZE, mass[find(contexts, _backoff_ngrams(contexts))[0]]
        )
        backoff_counts = np.where(
            is_root[context_index], 1, counts[find(edges, _backoff_ngrams(edges))[0]]
        )
        remaining_mass = np.maximum(
            backoff_mass - np.bincount(context_index, backoff_counts), 1
        )
        escape_bits = np.log2(mass / n_symbols) + np.log2(remaining_mass / backoff_mass)
        return cls(edges, np.log2(mass[context_index] / counts), contexts, escape_bits)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            edge_index, has_edge = find(self.edges, ngrams)
            bits[pending[has_edge]] += self.edge_bits[edge_index[has_edge]]
            pending = pending[~has_edge]
            ngrams = ngrams[~has_edge]
            context_index, has_context = find(self.contexts, ngrams >> 8)
            bits[pending[has_context]] += self.escape_bits[context_index[has_context]]
            is_unseen = ngrams >> 8 == _EMPTY_NGRAM
            bits[pending[is_unseen]] += np.log2(_ALPHABET_SIZE)
            pending = pending[~is_unseen]
            ngrams = _backoff_ngrams(ngrams[~is_unseen])
        return bits


class LanguageModel(NamedTuple):
    """Context trees keyed by language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        ngram_ids, ngrams = pd.factorize(_extract_ngrams(texts, self.order), sort=True)
        offsets = compute_offsets(texts)
        bits = np.empty((len(texts), len(self.trees)))
        for lang_index, tree in enumerate(self.trees.values()):
            bits[:, lang_index] = segment_sums(
                tree.code_lengths(ngrams)[ngram_ids], offsets
            )
        return bits


def train(
    labelled_docs: DataFrame, order: int = 4, max_edges: int = 2_000_000
) -> LanguageModel:
    """Train a model on the byte n-gram counts of every ``text`` with a non-null ``lang``, including duplicates.

    The model holds at most ``max_edges`` edges of 32 bytes each, split evenly across languages. A language
    over its limit keeps its most frequent edges and handles the rest through escapes. With no labelled
    text, the model is empty.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    prepare_workers(labelled_docs.sparkSession)
    with intermediates():
        counts = stage(_count_edges(labelled_docs, order))
        n_languages = counts.select("lang").distinct().count()
        if n_languages > MAX_LANGUAGES:
            raise ValueError(
                f"{n_languages} values of lang are more than the {MAX_LANGUAGES} a model can hold"
            )
        pruned_counts = (
            _prune_rare_edges(counts, max_edges // max(n_languages, 1))
            .toArrow()
            .to_pandas()
        )
    trees = {
        lang: ContextTree.from_counts(edges["edge"].to_numpy(), edges["n"].to_numpy())
        for lang, edges in pruned_counts.sort_values("edge").groupby("lang")
    }
    return LanguageModel(order, trees)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, and the text's ``code_bits`` under that language.

    If the text is null or has no letters, or the model is empty, the result is ``und`` with score 0 and
    null ``code_bits``. Ties are broken by ascending language name. Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: list[bytes]) -> Iterator[tuple]:
        languages = list(broadcast_model.value.trees)
        for text, bits in zip(
            texts, broadcast_model.value.code_lengths(texts), strict=True
        ):
            if text and languages:
                best = bits.argmin()
                yield languages[best], 1 / np.exp2(bits[best] - bits).sum(), bits[best]
            else:
                yield UNDETERMINED, 0.0, None

    input_bytes = F.when(text_or_empty().rlike(r"\p{L}"), utf8_bytes()).otherwise(
        F.lit(b"")
    )
    predict_udf = batched_text_udf(
        docs.sparkSession,
        predict_batch,
        "lang_pred string, score double, code_bits double",
        _BATCH_BYTES,
    )
    return with_struct_fields(docs, predict_udf(input_bytes))


def _count_edges(labelled_docs: DataFrame, order: int) -> DataFrame:
    """Count edges per language. Tasks count only the longest n-gram at each byte; suffix counts are summed from those."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_lang = defaultdict(list)
            for lang, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                texts_by_lang[lang].append(text)
            for lang, texts in texts_by_lang.items():
                for chunk in batch_by_size(texts, 2 * _BATCH_BYTES):
                    ngrams, counts = np.unique(
                        _extract_ngrams(chunk, order), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    texts = labelled_docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), utf8_bytes().alias("text")
    )
    partial_counts = texts.mapInArrow(
        count_ngrams, "lang string, gram bigint, n bigint"
    )
    ngram = F.col("gram")
    suffixes = (
        F.when(ngram >= marker, ngram % marker + marker)
        for marker in _NGRAM_LENGTH_MARKERS[1 : order + 2].tolist()
    )
    return (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select(
            "lang", F.explode(F.array_compact(F.array(*suffixes))).alias("edge"), "n"
        )
        .groupBy("lang", "edge")
        .agg(F.sum("n").alias("n"))
    )


def _prune_rare_edges(counts: DataFrame, max_edges_per_lang: int) -> DataFrame:
    """Prune by count rather than rank. No edge is more frequent than its suffixes, so retained edges keep them."""
    # The window has one row per distinct count, and n bytes yield fewer than sqrt(2n) distinct counts per order.
    cumulative_edges = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("n"))
    )
    within_limit = (
        counts.groupBy("lang", "n")
        .count()
        .withColumn("size", cumulative_edges)
        .where(F.col("size") <= max_edges_per_lang)
    )
    min_counts = within_limit.groupBy("lang").agg(F.min("n").alias("floor"))
    return (
        counts.join(F.broadcast(min_counts), "lang")
        .where(F.col("n") >= F.col("floor"))
        .drop("floor")
    )


def _extract_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """Return the n-gram ending at each byte of ``texts``, with up to ``order`` bytes of context from the same text."""
    data = np.frombuffer(bytes(order) + b"".join(texts), np.uint8)
    ngrams = np.ones(len(data) - order, np.int64)
    for shift in range(order + 1):
        ngrams <<= 8
        ngrams |= data[shift : shift + len(ngrams)]
    offsets = compute_offsets(texts)
    for position, marker in enumerate(_NGRAM_LENGTH_MARKERS[1 : order + 1]):
        prefix_indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[prefix_indices] = ngrams[prefix_indices] & (marker - 1) | marker
    return ngrams


def _backoff_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Drop the first byte of each n-gram, leaving the empty n-gram unchanged."""
    markers = _NGRAM_LENGTH_MARKERS[
        np.maximum(np.searchsorted(_NGRAM_LENGTH_MARKERS, ngrams, side="right") - 2, 0)
    ]
    return ngrams & (markers - 1) | markers
