"""Test PPM code lengths against a byte-by-byte reference implementation and check holdout accuracy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderloom.llm import language_id, queries
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    prose,
    with_clashing_columns,
)
from tests.support import tuples

ALPHABETS = {"aa": "aeioulmnrst", "bb": "aeiöüklmnzt"}
TRAINING_ROWS = [
    (seed, prose(seed, 150, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(6)
]
TRAINING_ROWS += [
    TRAINING_ROWS[0],
    (7, None, "aa"),
    (8, "", "cc"),
    (9, "ae", "bb"),
    (None, "qqq qqq", None),
]


@pytest.fixture(scope="module")
def model(session):
    return language_id.train(
        with_clashing_columns(create_documents_df(session, TRAINING_ROWS))
    )


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for pos, byte in enumerate(training_text):
            for length in range(min(order, pos) + 1):
                counts_by_context[training_text[pos - length : pos]][byte] += 1
    bits = 0.0
    for pos, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            counts = counts_by_context[text[pos - length : pos]]
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts))) if counts else 0
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_with_escapes_and_exclusions(model):
    texts = [
        text.encode()
        for text in (
            prose(20, 40, ALPHABETS["aa"]),
            "",
            "a",
            "Z📦\x00 ö",
            prose(21, 40, ALPHABETS["bb"]),
        )
    ]
    training_texts = {
        lang: [
            (text or "").encode() for _, text, label in TRAINING_ROWS if label == lang
        ]
        for lang in ALPHABETS
    }
    expected = [
        [
            reference_code_length(training_texts[lang], text, model.order)
            for lang in ALPHABETS
        ]
        for text in texts
    ]
    assert list(model.trees) == list(ALPHABETS)
    assert model.code_lengths(texts) == pytest.approx(np.array(expected))


def test_pruned_trees_respect_max_edges_and_stay_normalized(session):
    pruned = language_id.train(
        create_documents_df(session, TRAINING_ROWS), max_edges=600
    )
    assert all(100 < len(tree.edges) <= 300 for tree in pruned.trees.values())
    for context in (b"", b"a ma", b"zzz"):
        bits = pruned.code_lengths(
            [context + bytes([byte]) for byte in range(256)]
        ) - pruned.code_lengths([context])
        assert np.exp2(-bits).sum(axis=0) == pytest.approx(1)


def test_predicts_language_for_edge_case_rows(session, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 7 = 19"),
        (None, prose(30, 9, ALPHABETS["bb"])),
    ]
    rows += [(4, prose(31, 9, ALPHABETS["aa"]))] * 2 + [
        (5, prose(32, 900, ALPHABETS["aa"]) + prose(33, 900, ALPHABETS["bb"]) * 400)
    ]
    predictions = tuples(
        language_id.predict_language(
            with_clashing_columns(create_documents_df(session, rows)), model
        ),
        "doc_id",
        "lang_pred",
        "score",
    )
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (None, "bb", 1),
        (4, "aa", 1),
        (4, "aa", 1),
        (5, "bb", 1),
    ]
    assert sort_rows(
        [(doc_id, lang, round(score)) for doc_id, lang, score in predictions]
    ) == sort_rows(expected)


def test_ties_resolve_to_first_language(session, model):
    tied_model = model._replace(trees=dict.fromkeys(("xx", "yy"), model.trees["aa"]))
    assert tuples(
        language_id.predict_language(
            create_documents_df(session, [(1, "salt")]), tied_model
        ),
        "lang_pred",
        "score",
    ) == [("xx", 0.5)]


def test_handles_empty_input(session, model):
    untrained_model = language_id.train(create_documents_df(session, []))
    assert tuples(
        language_id.predict_language(
            create_documents_df(session, [(1, "salt")]), untrained_model
        ),
        "lang_pred",
    ) == [("und",)]
    assert language_id.predict_language(
        create_documents_df(session, []), model
    ).isEmpty()


def test_holdout_accuracy_meets_threshold(session, small_dir):
    predictions_df = queries.identify_languages(session, small_dir).join(
        queries.read_table(session, small_dir, "documents"), "doc_id"
    )
    is_correct = [
        lang == predicted
        for lang, predicted in tuples(
            predictions_df.filter("held_out"), "lang", "lang_pred"
        )
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) >= 0.97
