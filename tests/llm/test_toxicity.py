"""Tests for sentence-level toxicity detection trained on document-level labels. The insults are made-up words."""

import math
import random

import pytest

from orderloom.llm import queries, toxicity
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    prose,
    with_clashing_columns,
)
from tests.support import create_df, tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("zyxxy", "wuzzock", "wuzzocks", "wuzzocked", "qwyvv")


def generate_document(seed: int, insults: list[str]) -> str:
    sentences = [prose((seed, i), 8, n_distinct=300) for i in range(10)]
    sentences += [
        f"{prose((seed, insult), 3, n_distinct=300)} {insult}" for insult in insults
    ]
    random.Random(seed).shuffle(sentences)
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def model(session):
    rows = [
        (
            seed,
            generate_document(
                seed, random.Random(seed).sample(INSULTS, 1 + seed % 2) * (seed < 80)
            ),
        )
        for seed in range(300)
    ]
    labels = [(seed, int(seed < 80)) for seed in range(300)] + [
        (0, 0),
        (None, 1),
        (300, None),
        (301, 1),
        (999, 1),
    ]
    docs_df = create_documents_df(
        session, [*rows, rows[0], (300, "qwyvv"), (301, None), (None, "x")]
    )
    return toxicity.train(
        with_clashing_columns(docs_df),
        with_clashing_columns(create_df(session, LABEL_SCHEMA, labels)),
    )


def test_returns_toxic_sentence_offsets(session, model):
    toxic_sentence = "Such a WUZZOCKING fool"
    text = f"📦 {generate_document(500, [])} See www.example.com now\n{toxic_sentence}! {generate_document(501, [])}"
    ((predicted, (span,)),) = tuples(
        toxicity.score(create_documents_df(session, [(1, text)]), model),
        "predicted",
        "toxic_sentences",
    )
    assert predicted == 1 and text[span["start"] : span["end"]] == toxic_sentence


def test_sentence_scores_combine_by_noisy_or(session, model):
    scaled_model = model._replace(weights=model.weights * 0.7)
    texts = ["zyxxy", "qwyvv", "zyxxy. Calm words? qwyvv\nzyxxy"]
    first_score, second_score, combined_score = (
        score
        for (score,) in tuples(
            toxicity.score(
                create_documents_df(session, list(enumerate(texts))), scaled_model
            ),
            "score",
        )
    )
    assert 0.01 < first_score < 0.99
    assert combined_score == pytest.approx(
        1 - math.prod([1 - first_score, 1 - second_score, 1 - first_score])
    )


def test_handles_edge_cases_and_long_documents(session, model):
    long_text = generate_document(502, []) * 3_000
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (4, long_text),
        (None, "calm"),
        (5, f"{long_text} zyxxy"),
    ]
    docs_df = with_clashing_columns(create_documents_df(session, rows))
    scores = tuples(toxicity.score(docs_df, model), "doc_id", "score")
    assert sort_rows(
        [(doc_id, round(score, 1)) for doc_id, score in scores]
    ) == sort_rows([(doc_id, float(doc_id == 5)) for doc_id, _ in rows])
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sort_rows(
        tuples(filtered_df, "doc_id", "text")
    ) == sort_rows(rows[:-1])


def test_scores_are_zero_when_training_lacks_a_class(session):
    docs_df = create_documents_df(session, [(1, "zyxxy"), (2, "zyxxy too")])
    for labels in ([], [(1, 1), (2, 1)]):
        assert (
            tuples(
                toxicity.score(
                    docs_df,
                    toxicity.train(docs_df, create_df(session, LABEL_SCHEMA, labels)),
                ),
                "score",
            )
            == [(0.0,)] * 2
        )


def test_empty_input_returns_no_scores(session, model):
    assert toxicity.score(create_documents_df(session, []), model).isEmpty()


def test_holdout_recall_and_false_positive_rate(session, medium_dir):
    holdout_df = queries.score_toxicity(session, medium_dir).filter("held_out")
    outcomes = tuples(
        holdout_df.join(queries.read_table(session, medium_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert outcomes.count((1, 1)) >= 3 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.03 * outcomes.count((0, 0))
