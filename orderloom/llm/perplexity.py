"""Score document quality by perplexity under an n-gram model trained on a reference corpus.

The model is interpolated modified Kneser-Ney (Chen and Goodman, "An empirical study of smoothing
techniques for language modeling", 1998). With ``c`` the count of an n-gram, ``D`` one of three discounts
per order, and the sums taken over all words that follow the context:

    p(word | context) = (c - D(c) + sum(D) * p(word | shorter context)) / sum(c)

Below the highest order, ``c`` is the continuation count: the number of distinct words preceding the n-gram.
Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown word.

The counts grow with the reference corpus, so they are sharded by hash and never collected.
Each *block* of documents sends its deduplicated keys to the shards, one array per shard, and receives
arrays of counts. A frequent n-gram is therefore looked up once per block, which avoids key skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from orderloom.llm.arrays import find_run_starts, splitmix64, segment_sums
from orderloom.llm.runtime import (
    batch_by_size,
    group_sorted_batches,
    prepare_workers,
    short_lived_shuffles,
    unique_column_name,
    valid_utf8_text,
)
from orderloom.operators import lookup, union_of
from orderloom.session import get_shuffle_partitions
from orderloom.sources.scratch import intermediates, stage

ORDER = 2
KEEP_QUANTILE = 0.9

_START, _END = 0, 1
_VALUE_COLUMNS = ("kept", "total", "freed")
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_ENTRIES_PER_SHARD = 2_000_000
_BINS_PER_BIT = 1_000

# Hash bytes used as a word sequence's key within its shard: one lookup in 100 million hits a collision.
_KEY_BYTES = 6


class NgramModel(NamedTuple):
    """A sharded n-gram model. ``entries`` has a ``shard`` column and packed arrays of ``keys`` and ``values``.

    Each word sequence has three values: its discounted count and, as a context, the sum of the counts
    of the n-grams that extend it and the sum of their discounts.
    """

    order: int
    n_words: int
    n_shards: int
    entries: DataFrame


def train(reference_docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Train a model on every n-gram in ``text``, without sampling or pruning.

    Words are split on ASCII whitespace and keep their case and punctuation, which are strong quality
    signals. Each text is one sequence, and duplicate rows are counted each time. A model trained on an
    empty corpus contains only the unknown word and gives every document a perplexity of 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = reference_docs.sparkSession
    prepare_workers(spark)
    word_cols = [f"w{position}" for position in range(order)]
    tables, n_entries = [], 0
    with intermediates() as scope, short_lived_shuffles(spark):
        ngrams = _count_ngrams(reference_docs, word_cols)
        while word_cols:
            ngrams = stage(ngrams)
            ngram_count, discount = _estimate_discounts(ngrams)
            contexts = ngrams.groupBy(*word_cols[:-1]).agg(
                F.sum("n").alias("total"), F.sum(discount).alias("freed")
            )
            tables += [
                ngrams.select(*word_cols, (F.col("n") - discount).alias("kept")),
                contexts.dropna(),
            ]
            n_entries += ngram_count
            word_cols = word_cols[1:]
            ngrams = _continuation_counts(ngrams, word_cols) if word_cols else ngrams
        n_shards = max(get_shuffle_partitions(spark), n_entries // _ENTRIES_PER_SHARD)
        entries = scope.result(
            union_of(_pack_entries(table, n_shards) for table in tables)
        )
    return NgramModel(order, ngram_count, n_shards, entries)


def score_perplexity(
    docs: DataFrame,
    model: NgramModel,
    passthrough_cols: Sequence[str] = ("doc_id", "lang"),
    passes: int = 6,
) -> DataFrame:
    """Return one row per document with ``passthrough_cols``, ``n_words`` and ``perplexity``.

    The end-of-text token is also scored. Text that is null or has no words gets a null perplexity,
    duplicate rows are scored separately, and all other columns are dropped.

    The corpus is scored in ``passes`` sequential parts, so that scratch space holds the lookups of
    only one part at a time. The number of passes does not affect the result.
    """
    prepare_workers(docs.sparkSession)
    passthrough_cols = [
        name
        for name in passthrough_cols
        if name.lower() not in ("n_words", "perplexity")
    ]
    rows = docs.select(
        F.struct(*passthrough_cols).alias("row"), valid_utf8_text().alias("text")
    )
    assigned_pass = F.pmod(F.xxhash64("row"), passes)
    parts = []
    for pass_index in range(passes):
        with intermediates() as scope, short_lived_shuffles(docs.sparkSession):
            blocks = stage(_build_blocks(rows.where(assigned_pass == pass_index)))
            parts.append(
                scope.result(
                    _compute_perplexities(
                        blocks, _lookup_ngram_values(blocks, model), model
                    )
                )
            )
    return union_of(parts).select("row.*", "n_words", "perplexity")


def flag_low_perplexity(
    scored: DataFrame, quantile: float = KEEP_QUANTILE, by: str = "lang"
) -> DataFrame:
    """Add ``threshold``, the per-language perplexity ``quantile``, and ``kept``, true for rows at or below it.

    The quantile is computed without sampling and rounded up by less than 0.07%, so tied rows get the
    same flag. Rows with a null language form one group, and rows with a null perplexity are not kept.
    """
    group_col = unique_column_name(scored, "group")
    max_bin_col = unique_column_name(scored, "last_bin")
    perplexity_bin = F.ceil(F.log2("perplexity") * _BINS_PER_BIT)
    grouped = scored.withColumn(group_col, F.struct(by))
    # The windows run over a histogram of about ten thousand bins per language, regardless of corpus size.
    window = Window.partitionBy(group_col)
    cumulative_share = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(
        window
    )
    histogram = (
        grouped.where(F.isnotnull("perplexity"))
        .groupBy(group_col, perplexity_bin.alias("bin"))
        .count()
    )
    thresholds = (
        histogram.withColumn("share", cumulative_share)
        .where(F.col("share") >= quantile)
        .groupBy(group_col)
        .agg(F.min("bin").alias(max_bin_col))
    )
    output_cols = {
        "threshold": F.pow(F.lit(2), F.col(max_bin_col) / _BINS_PER_BIT),
        "kept": F.coalesce(perplexity_bin <= F.col(max_bin_col), F.lit(False)),
    }
    return (
        lookup(grouped, thresholds, group_col)
        .withColumns(output_cols)
        .drop(group_col, max_bin_col)
    )


class _DocumentBlock(NamedTuple):
    """Dictionary-encoded documents: distinct word hashes, each token's index into them, and document lengths."""

    vocabulary: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _DocumentBlock:
        token_lists = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(token_lists.flatten(), "")
        words = token_lists.flatten().filter(non_empty).dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest,
            words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        lengths = np.bincount(
            token_lists.value_parent_indices().filter(non_empty), minlength=len(texts)
        )
        return cls(np.fromiter(hashes, np.uint64), words.indices.to_numpy(), lengths)

    @classmethod
    def unpack(cls, row: pa.RecordBatch) -> _DocumentBlock:
        return cls(
            *map(
                np.frombuffer,
                (row[name][0].as_py() for name in cls._fields),
                (np.uint64, np.int32, np.int64),
            )
        )

    def offsets(self) -> np.ndarray:
        """Return the offsets of each document's predictions: one per word plus one for the end token."""
        return np.concatenate([[0], np.cumsum(self.lengths + 1)])

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return one array per n-gram position: the ``order - 1`` context words, then the predicted word."""
        columns = [
            np.insert(self.vocabulary[self.tokens], np.cumsum(self.lengths), _END)
        ]
        while len(columns) < order:
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][self.offsets()[:-1]] = _START
        return columns

    def lookups(
        self, order: int, n_shards: int
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return the hashes to look up, sorted by shard, and per order the indices of each n-gram and its context."""
        # The extra last element is the start token, the only context that is not also a prediction.
        columns = [
            np.append(column, np.uint64(_START)) for column in self.ngrams(order)
        ]
        hashes = _sequence_hashes([], 1)
        codes = [np.zeros(len(columns[0]), np.intp)]
        for length in range(1, order + 1):
            ngram_codes, distinct = pd.factorize(
                _sequence_hashes(columns[-length:], len(columns[0]))
            )
            codes.append(ngram_codes + len(hashes))
            hashes = np.concatenate([hashes, distinct])
        by_shard = np.argsort(_assign_shards(hashes, n_shards), kind="stable")
        ranks = np.empty(len(hashes), np.int32)
        ranks[by_shard] = np.arange(len(hashes))
        previous = np.arange(-1, len(columns[0]) - 2)
        previous[self.offsets()[:-1]] = -1
        return hashes[by_shard], [
            (ranks[higher[:-1]], ranks[lower[previous]])
            for lower, higher in pairwise(codes)
        ]


def _sequence_hashes(columns: Sequence[np.ndarray], size: int) -> np.ndarray:
    hashes = np.full(size, len(columns) << 32, np.uint64)
    for column in columns:
        hashes = splitmix64(hashes + column)
    return hashes


def _assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def _split_by_shard(
    n_shards: int, hashes: np.ndarray, **payloads: np.ndarray
) -> dict[str, pa.Array]:
    """Pack ``hashes`` (as ``keys``) and ``payloads`` into one row per shard. All inputs must be sorted by shard."""
    shards = _assign_shards(hashes, n_shards)
    starts = find_run_starts(shards)
    keys = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    packed = {
        name: _pack_rows(array, starts)
        for name, array in {"keys": keys, **payloads}.items()
    }
    return {"shard": pa.array(shards[starts], pa.int32()), **packed}


def _pack_rows(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize a matrix to a binary column, with one value per row range delimited by ``starts``."""
    offsets = np.append(starts, len(rows)) * rows.shape[1] * rows.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(rows)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _concat_binary_column(name: str, batches: Iterable[pa.RecordBatch]) -> bytes:
    """Concatenate the non-null values of a binary column."""
    return b"".join(
        value
        for batch in batches
        for value in batch[name].drop_null().to_numpy(zero_copy_only=False)
    )


def _unpack_keys(packed: bytes) -> np.ndarray:
    unmasked = np.ndarray(
        len(packed) // _KEY_BYTES, "<u8", packed + bytes(8), strides=_KEY_BYTES
    )
    return unmasked & np.uint64((1 << 8 * _KEY_BYTES) - 1)


def _unpack_values(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.float32).reshape(-1, len(_VALUE_COLUMNS))


def _count_ngrams(reference_docs: DataFrame, word_cols: list[str]) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _DocumentBlock.of(batch["text"]).ngrams(len(word_cols))
            codes, distinct = pd.factorize(_sequence_hashes(columns, len(columns[0])))
            distinct_indices = np.empty(len(distinct), np.intp)
            distinct_indices[codes] = np.arange(len(codes))
            yield pa.record_batch(
                [
                    *(column[distinct_indices].view(np.int64) for column in columns),
                    np.bincount(codes),
                ],
                [*word_cols, "n"],
            )

    schema = ", ".join(f"{name} bigint" for name in [*word_cols, "n"])
    return (
        reference_docs.select(valid_utf8_text().alias("text"))
        .mapInArrow(count_per_batch, schema)
        .groupBy(*word_cols)
        .agg(F.sum("n").alias("n"))
    )


def _continuation_counts(ngrams: DataFrame, cols: list[str]) -> DataFrame:
    """Compute continuation counts for the next lower order. Text-initial n-grams have no predecessor, so keep raw counts."""
    return ngrams.groupBy(*cols).agg(
        F.when(F.col(cols[0]) == _START, F.sum("n")).otherwise(F.count("*")).alias("n")
    )


def _estimate_discounts(ngrams: DataFrame) -> tuple[int, Column]:
    """Return the number of n-grams and a discount expression estimated from how many occur 1 to 4 times."""
    ngram_count, *count_freqs = ngrams.agg(
        F.count("*"), *(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))
    ).first()
    discounts = _FALLBACK_DISCOUNTS
    if all(count_freqs):
        scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = [
            k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1] for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return ngram_count, F.element_at(
        F.lit(list(discounts)), F.least("n", F.lit(3)).cast("int")
    )


def _pack_entries(table: DataFrame, n_shards: int) -> DataFrame:
    """Pack a table of word and value columns into sharded model entries. Missing value columns default to 0."""
    word_cols = table.drop(*_VALUE_COLUMNS).columns
    value_indices = {
        name: _VALUE_COLUMNS.index(name) for name in table.drop(*word_cols).columns
    }

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in map(pa.Table.from_batches, batch_by_size(batches, 1 << 19)):
            hashes = _sequence_hashes(
                [rows[name].to_numpy().view(np.uint64) for name in word_cols], len(rows)
            )
            values = np.zeros((len(rows), len(_VALUE_COLUMNS)), np.float32)
            for name, index in value_indices.items():
                values[:, index] = rows[name].to_numpy()
            by_shard = np.argsort(_assign_shards(hashes, n_shards), kind="stable")
            yield pa.record_batch(
                _split_by_shard(
                    n_shards, hashes[by_shard], values=values.take(by_shard, axis=0)
                )
            )

    return table.mapInArrow(pack, "shard int, keys binary, values binary")


def _build_blocks(rows: DataFrame) -> DataFrame:
    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = {
                name: [array.tobytes()]
                for name, array in _DocumentBlock.of(batch["text"])._asdict().items()
            }
            yield pa.record_batch(
                {
                    **packed,
                    "rows": pa.ListArray.from_arrays([0, len(batch)], batch["row"]),
                }
            )

    schema = StructType.fromDDL("vocabulary binary, tokens binary, lengths binary")
    schema.add("rows", ArrayType(rows.schema["row"].dataType))
    # The ids are nondeterministic but only read after staging, so a task retry cannot make them inconsistent.
    return rows.mapInArrow(to_blocks, schema.toNullable()).withColumn(
        "block", F.monotonically_increasing_id()
    )


class _ShardCounts:
    """An in-memory lookup table for one shard, with n-gram and context entries summed by key."""

    def __init__(self, entries: list[pa.RecordBatch]) -> None:
        keys = _concat_binary_column("keys", entries)
        values = _concat_binary_column("values", entries)
        codes, distinct = pd.factorize(_unpack_keys(keys))
        self._index = pd.Index(distinct)
        # The extra last row holds zeros for unknown keys.
        sums = [
            np.bincount(codes, column, len(distinct) + 1)
            for column in _unpack_values(values).T
        ]
        self._values = np.column_stack(sums).astype(np.float32)

    def answer(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        values = self._values.take(
            self._index.get_indexer(
                _unpack_keys(_concat_binary_column("keys", [requests]))
            ),
            axis=0,
        )
        sizes = pc.binary_length(requests["keys"]).to_numpy() // _KEY_BYTES
        return requests.select(["block", "shard"]).append_column(
            "values", _pack_rows(values, np.cumsum(sizes) - sizes)
        )


def _lookup_ngram_values(blocks: DataFrame, model: NgramModel) -> DataFrame:
    """Join each block's keys to the shards, returning ``block``, ``shard`` and ``values`` (0 for unknown keys)."""
    order, n_shards = model.order, model.n_shards

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, (row,) in group_sorted_batches("block", batches):
            requests = _split_by_shard(
                n_shards, _DocumentBlock.unpack(row).lookups(order, n_shards)[0]
            )
            yield pa.record_batch(
                {**requests, "block": np.full(len(requests["shard"]), block_id)}
            )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer each shard's entries, whose null ``block`` sorts first, then stream the requests against them."""
        for _, slices in group_sorted_batches("shard", batches):
            entries, counts = [], None
            for rows in slices:
                n_entries = rows["block"].null_count
                if n_entries:
                    entries.append(rows[:n_entries])
                if n_entries < len(rows):
                    counts = counts or _ShardCounts(entries)
                    yield counts.answer(rows[n_entries:])

    requests = blocks.drop("rows").mapInArrow(
        build_requests, "shard int, keys binary, block bigint"
    )
    return (
        model.entries.unionByName(requests, allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", "block")
        .mapInArrow(serve_requests, "block bigint, shard int, values binary")
    )


def _compute_perplexities(
    blocks: DataFrame, lookup_results: DataFrame, model: NgramModel
) -> DataFrame:
    order, vocab_size, n_shards, _ = model

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score each block. The block's row has a null ``shard``, so it sorts before its lookup results."""
        for _, (first, *rest) in group_sorted_batches("block", batches):
            block = _DocumentBlock.unpack(first)
            discounted, context_totals, backoff_mass = _unpack_values(
                _concat_binary_column("values", [first, *rest])
            ).T
            probs = np.full(block.offsets()[-1], 1 / (vocab_size + 1))
            for ngram_idx, context_idx in block.lookups(order, n_shards)[1]:
                totals = context_totals[context_idx]
                np.divide(
                    discounted[ngram_idx] + backoff_mass[context_idx] * probs,
                    totals,
                    out=probs,
                    where=totals > 0,
                )
            bits = -segment_sums(np.log2(probs), block.offsets())
            perplexity = pa.array(
                np.exp2(bits / (block.lengths + 1)), mask=block.lengths == 0
            )
            yield pa.record_batch(
                {
                    "row": first["rows"][0].values,
                    "n_words": block.lengths,
                    "perplexity": perplexity,
                }
            )

    schema = (
        StructType()
        .add("row", blocks.schema["rows"].dataType.elementType)
        .add("n_words", "long")
        .add("perplexity", "double")
    )
    return (
        blocks.unionByName(lookup_results, allowMissingColumns=True)
        .repartition("block")
        .sortWithinPartitions("block", "shard")
        .mapInArrow(score_blocks, schema)
    )
