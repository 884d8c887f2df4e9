"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and their stems, and noisy-OR combines the
scores: ``1 - product(1 - sentence score)``. Only documents are labelled, but maximizing their
likelihood attributes the labels to individual sentences, so the model can identify the toxic ones.

Weights are non-negative, so padding an insult with harmless words cannot lower its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import find_run_starts, iter_run_bounds, segment_sums
from orderloom.llm.runtime import (
    batch_by_size,
    sample_by_hash,
    batched_text_udf,
    prepare_workers,
    valid_utf8_text,
    with_struct_fields,
)
from orderloom.llm.words import TokenizedTexts
from orderloom.operators import union_of
from orderloom.sources.scratch import intermediates, stage

THRESHOLD = 0.7

# Features are whole words and their prefixes, so inflected forms share weights.
_STEM_LENGTHS = range(3, 9)
_BATCH_CHARS = 1 << 19
_LINE_TERMINATORS = [ord(char) for char in "\n\r。！？"]
_SENTENCE_TERMINATORS = [ord(char) for char in ".!?…"]
_RESULT_SCHEMA = (
    "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"
)
_BAG_SCHEMA = "array<struct<features: array<int>, n: int>>"

# Baseline log-odds of a sentence. Sentences without features score 0, so length alone cannot flag a document.
_BIAS = -12.0

# Probability, in training only, that a toxic sentence triggers its document's label. Keeping it below 1 lets
# every toxic sentence contribute to the likelihood; otherwise the first would explain away the rest.
_NOTICED = 0.5


class ToxicityModel(NamedTuple):
    """Feature hashes and the weights they add to a sentence's log-odds."""

    features: np.ndarray
    weights: np.ndarray


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 8_000,
    max_features: int = 5_000,
    max_entries: int = 4_000_000,
    sparsity: float = 1.0,
) -> ToxicityModel:
    """Train the sentence model on the ``docs`` whose ``toxic`` value in ``labels`` is 0 or 1.

    Samples the ``max_per_class`` ids with the lowest hashes from each class. Spark selects the
    ``max_features`` features most associated with toxic documents and encodes each document as a bag
    of sentence feature sets. The bags, capped at ``max_entries`` values in total, are fitted in memory
    with an L1 penalty of ``sparsity``.

    Null ids and labels are ignored, conflicting labels resolve to toxic, and texts are deduplicated.
    If either class is missing, the model has no features and scores everything 0.
    """
    prepare_workers(docs.sparkSession)
    with intermediates():
        sample_df = stage(_sample_labelled_docs(docs, labels, max_per_class))
        features, llr_scores = _select_features(sample_df, max_features)
        if not len(features):
            return ToxicityModel(features, np.zeros(0))
        bag_udf = batched_text_udf(
            docs.sparkSession,
            lambda texts: _build_feature_bags(texts, features),
            _BAG_SCHEMA,
            _BATCH_CHARS,
        )
        bags_df = stage(
            sample_df.select(
                F.xxhash64("text").alias("digest"),
                "toxic",
                bag_udf("text").alias("bag"),
            )
        )
        weights = _fit(
            _downsample_bags(bags_df, max_entries).toArrow().sort_by("digest"),
            llr_scores,
            sparsity,
        )
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if ``score >= threshold``) and ``toxic_sentences``, without a shuffle.

    Each sentence has zero-based ``start`` and ``end`` code point offsets and its own ``score``. Sentences
    scoring at least 0.5 are listed, and a document predicted toxic always lists its highest-scoring one.
    Null texts and texts without words score 0.
    """
    scored_df = with_struct_fields(
        docs, _prediction_column(docs.sparkSession, model, threshold)
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score` predicts to be toxic, leaving the schema unchanged."""
    return docs.where(
        _prediction_column(docs.sparkSession, model, threshold)["score"] < threshold
    )


def _prediction_column(
    spark: SparkSession, model: ToxicityModel, threshold: float
) -> Column:
    return batched_text_udf(
        spark,
        lambda texts: _predict_batch(texts, model, threshold),
        _RESULT_SCHEMA,
        _BATCH_CHARS,
    )(valid_utf8_text())


def _extract_features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature hashes) for whole words and then for each stem length."""
    yield np.arange(len(words.starts)), words.hashes()
    yield from map(words.stems, _STEM_LENGTHS)


class _Sentences:
    """Sentence boundaries for a batch of texts.

    A sentence ends at a line terminator, or at a sentence terminator not directly followed by a word.
    """

    def __init__(self, texts: list[str]) -> None:
        self.words = words = TokenizedTexts(texts)
        terminators = np.flatnonzero(
            np.isin(words.code_points, _SENTENCE_TERMINATORS, kind="sort")
        )
        line_ends = np.flatnonzero(
            np.isin(words.code_points, _LINE_TERMINATORS, kind="sort")
        )
        next_word = np.searchsorted(words.starts, terminators)
        is_boundary = np.append(words.starts, -1)[next_word] != terminators + 1

        is_start = np.zeros(len(words.starts) + 1, bool)
        is_start[0] = is_start[next_word[is_boundary]] = is_start[
            np.searchsorted(words.starts, line_ends)
        ] = True
        first_words = np.flatnonzero(is_start)
        self.of_word = np.cumsum(is_start[:-1]) - 1
        self.starts = words.starts[first_words[:-1]]
        self.ends = words.ends[first_words[1:] - 1]
        self.text_offsets = np.searchsorted(first_words, words.word_offsets)

    def having(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, index into ``features``) matches, sorted by sentence."""
        index = pd.Index(features)
        matches = (
            (word_idx, index.get_indexer(hashes))
            for word_idx, hashes in _extract_features(self.words)
        )
        pairs = np.concatenate(
            [
                self.of_word[word_idx[pos >= 0]] * len(features) + pos[pos >= 0]
                for word_idx, pos in matches
            ]
        )
        return np.divmod(np.unique(pairs), max(len(features), 1))


def _predict_batch(
    texts: list[str], model: ToxicityModel, threshold: float
) -> Iterator[tuple]:
    sentences = _Sentences(texts)
    sentence_idx, feature_idx = sentences.having(model.features)
    weight_sums = np.bincount(
        sentence_idx, model.weights[feature_idx], len(sentences.starts)
    )
    hazards = np.logaddexp(0, _BIAS + weight_sums) * (weight_sums > 0)
    sentence_scores = -np.expm1(-hazards)
    offsets = sentences.text_offsets
    for text_idx, text_score in enumerate(
        np.abs(np.expm1(-segment_sums(hazards, offsets))).tolist()
    ):
        toxic_sentences = []
        if text_score >= min(threshold, 0.5):
            first_sentence, text_start = (
                offsets[text_idx],
                sentences.words.text_offsets[text_idx],
            )
            scores = sentence_scores[first_sentence : offsets[text_idx + 1]]
            cutoff = min(0.5, scores.max(initial=0)) if text_score >= threshold else 0.5
            toxic_idx = first_sentence + np.flatnonzero(scores >= cutoff)
            toxic_sentences = [
                (
                    sentences.starts[i] - text_start,
                    sentences.ends[i] - text_start,
                    sentence_scores[i],
                )
                for i in toxic_idx
            ]
        yield text_score, toxic_sentences


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    label = F.max(F.col("toxic").cast("int")).alias("toxic")
    doc_labels_df = stage(
        labels.where(F.isnotnull("doc_id")).groupBy("doc_id").agg(label)
    )
    class_dfs = (doc_labels_df.where(F.col("toxic") == value) for value in (0, 1))
    sampled_labels_df = union_of(
        sample_by_hash(class_df, F.xxhash64("doc_id"), max_per_class)
        for class_df in class_dfs
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return labelled_df.groupBy(valid_utf8_text().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )


def _select_features(
    sample_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top toxic features and their log-likelihood ratios (LLR) against the base rate."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in batch_by_size(
                    batch["text"]
                    .filter(batch["toxic"].to_numpy() == label)
                    .to_pylist(),
                    1 << 21,
                ):
                    words = TokenizedTexts(texts)
                    text_idx = words.text_index()
                    for word_idx, hashes in _extract_features(words):
                        codes, features = pd.factorize(hashes.view(np.int64))
                        n_docs = np.bincount(
                            pd.unique(codes * len(texts) + text_idx[word_idx])
                            // len(texts)
                        )
                        yield pa.record_batch(
                            {
                                "feature": features,
                                "n": n_docs,
                                "n_toxic": n_docs * label,
                            }
                        )

    def llr_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    base_rate = sample_df.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.uint64), np.zeros(0)
    n, n_toxic = F.col("n"), F.col("n_toxic")
    llr = llr_term(n_toxic, n * base_rate) + llr_term(n - n_toxic, n * (1 - base_rate))
    top_features = (
        sample_df.mapInArrow(
            count_documents, "feature bigint, n bigint, n_toxic bigint"
        )
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
        .where((n_toxic >= 2) & (n_toxic > n * (1 + base_rate) / 2))
        .select("feature", llr.alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    return (
        top_features["feature"].to_numpy().view(np.uint64),
        top_features["evidence"].to_numpy(),
    )


def _build_feature_bags(texts: list[str], features: np.ndarray) -> list[list[tuple]]:
    """Count each text's sentences by feature set, including the empty set."""
    sentences = _Sentences(texts)
    sentence_idx, feature_idx = sentences.having(features)
    bags = [Counter({(): n}) for n in np.diff(sentences.text_offsets).tolist()]
    text_indices = (
        np.searchsorted(
            sentences.text_offsets,
            sentence_idx[find_run_starts(sentence_idx)],
            side="right",
        )
        - 1
    )
    for text_idx, (start, end) in zip(
        text_indices, iter_run_bounds(sentence_idx), strict=True
    ):
        bags[text_idx][tuple(feature_idx[start:end].tolist())] += 1
        bags[text_idx][()] -= 1
    return [list(bag.items()) for bag in bags]


def _downsample_bags(bags_df: DataFrame, max_entries: int) -> DataFrame:
    """Keep the bags with the lowest digests, up to ``max_entries`` values in total. Usually all bags fit."""
    bucket = F.shiftrightunsigned("digest", 52)
    n_entries = F.aggregate(
        "bag", F.lit(0).cast("bigint"), lambda acc, x: acc + F.size(x["features"]) + 1
    )
    bucket_sizes = (
        bags_df.groupBy(bucket.alias("band"))
        .agg(F.sum(n_entries).alias("n"))
        .toArrow()
        .sort_by("band")
    )
    selected_buckets = bucket_sizes["band"].to_numpy()[
        np.cumsum(bucket_sizes["n"].to_numpy()) <= max_entries
    ]
    return bags_df.where(bucket <= int(selected_buckets.max(initial=-1)))


def _fit(
    bags: pa.Table, llr_scores: np.ndarray, sparsity: float, steps: int = 300
) -> np.ndarray:
    """Minimize the document-level noisy-OR log loss using projected RMSProp.

    The loss has many local minima, so weights are initialized from the univariate ``llr_scores``.
    Features with higher scores are penalized less (adaptive lasso).
    """
    is_toxic = bags["toxic"].to_numpy() == 1
    doc_bags = bags["bag"].combine_chunks()
    instances = doc_bags.flatten()
    doc_idx = doc_bags.value_parent_indices().to_numpy()
    counts = instances.field("n").to_numpy()
    feature_sets = instances.field("features")
    instance_idx = feature_sets.value_parent_indices().to_numpy()
    feature_idx = feature_sets.flatten().to_numpy()

    weights = np.minimum(0.3 * llr_scores, 8)
    mean_square = np.zeros(len(llr_scores))
    for step in range(1, steps + 1):
        scores = 1 / (
            1
            + np.exp(
                -_BIAS - np.bincount(instance_idx, weights[feature_idx], len(instances))
            )
        )
        trigger_probs = _NOTICED * scores
        hazards = np.clip(
            np.bincount(doc_idx, -counts * np.log1p(-trigger_probs), len(is_toxic)),
            1e-12,
            50,
        )
        # Gradient w.r.t. sentence log-odds of -log(1 - exp(-hazard)), or of -log(1 - score) for non-toxic documents.
        toxic_grads = (
            -trigger_probs
            * (1 - scores)
            / (1 - trigger_probs)
            / np.expm1(hazards)[doc_idx]
        )
        logit_grads = counts * np.where(is_toxic[doc_idx], toxic_grads, scores)
        gradient = (
            np.bincount(feature_idx, logit_grads[instance_idx], len(weights))
            + sparsity / llr_scores
        )
        mean_square += 0.1 * (gradient**2 - mean_square)
        update = (
            0.5
            * (1 - step / steps)
            * gradient
            / np.sqrt(mean_square / (1 - 0.9**step) + 1e-12)
        )
        weights = np.maximum(weights - update, 0)
    return weights
