"""Train the block classifier on a sample of pages and apply it to the full dataset.

The design follows Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling
model", 2020.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import compute_offsets
from orderloom.llm.main_text import lstm
from orderloom.llm.main_text.leaves import Leaf, features, read_leaves
from orderloom.llm.main_text.lessons import generate_training_examples
from orderloom.llm.runtime import sample_by_hash, batched_text_udf, valid_utf8_text

_LEAF_BATCH_SIZE = 2_048


def train(
    pages: DataFrame,
    sample_pages: int = 200,
    max_sample_bytes: int = 100_000,
    n_layouts: int = 1_500,
) -> lstm.BiLstm:
    """Train the classifier on a bounded ``html`` sample from ``pages`` and ``n_layouts`` synthetic layouts of it.

    The sample is the ``sample_pages`` rows with the lowest hashes among pages of at most ``max_sample_bytes``.
    If no page is eligible, the model is trained on synthetic layouts only.
    """
    id_cols = [name for name in ("page_id", "url") if name in pages.columns]
    eligible_pages = pages.filter(F.octet_length("html").between(1, max_sample_bytes))
    # Include the ids in the hash so that a heavily duplicated page cannot fill the sample.
    sample = sample_by_hash(
        eligible_pages, F.xxhash64("html", *id_cols), sample_pages
    ).select(valid_utf8_text("html"))
    return fit(sorted({html for (html,) in sample.collect()}), n_layouts)


def extract(pages: DataFrame, model: lstm.BiLstm) -> DataFrame:
    """Add ``text``, the blocks of ``html`` classified as main text, and its length ``n_chars``.

    Within a block, character references are decoded and whitespace is collapsed. Blocks are joined
    with newlines in document order; ``<br>`` ends a block. Pages that are null, empty or have no
    main text yield an empty string. Pages are not truncated, and no shuffle is required.
    """
    extract_udf = batched_text_udf(
        pages.sparkSession,
        lambda batch: extract_main_texts(batch, model),
        "string",
        4 << 20,
    )
    return pages.withColumn("text", extract_udf(valid_utf8_text("html"))).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def fit(pages: Sequence[str], n_layouts: int) -> lstm.BiLstm:
    """Fit the classifier to an in-memory sample of pages."""
    return lstm.fit(
        [
            (features(leaves), np.float32(labels))
            for leaves, labels in generate_training_examples(pages, n_layouts)
        ]
    )


def extract_main_texts(pages: Sequence[str], model: lstm.BiLstm) -> list[str]:
    """Extract the main text of each page in an in-memory batch."""
    leaves_by_page = [read_leaves(html) for html in pages]
    leaves = [leaf for page in leaves_by_page for leaf in page]
    if not leaves:
        return [""] * len(pages)
    batches = (
        leaves[start : start + _LEAF_BATCH_SIZE]
        for start in range(0, len(leaves), _LEAF_BATCH_SIZE)
    )
    offsets = compute_offsets(leaves_by_page)
    logits = model.logits(
        np.concatenate([model.embed(features(batch)) for batch in batches]), offsets
    )
    scores_by_page = np.split(np.tanh(logits / 2), offsets[1:-1])
    return [
        "\n".join(_select_main_blocks(page, scores.tolist()))
        for page, scores in zip(leaves_by_page, scores_by_page, strict=True)
    ]


def _select_main_blocks(leaves: list[Leaf], scores: list[float]) -> Iterator[str]:
    """Yield the full text of each block whose length-weighted sum of leaf scores is positive."""
    for _, scored_leaves in groupby(
        zip(leaves, scores, strict=True), key=lambda pair: pair[0].block
    ):
        texts, weighted_scores = zip(
            *((leaf.text, score * len(leaf.text)) for leaf, score in scored_leaves),
            strict=True,
        )
        if sum(weighted_scores) > 0:
            yield " ".join("".join(texts).split())
