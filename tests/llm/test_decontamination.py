"""Test containment search against a brute-force comparison of all documents and benchmark items."""

import random
import re

import pytest

from orderloom.llm import decontamination
from orderloom.llm.runtime import BROADCAST_VALUES_SETTING
from orderloom.operators.lookup import HOT_KEY_ROWS_SETTING
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    prose,
    with_clashing_columns,
)
from tests.support import create_df, tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    (item_id, prose(f"item {item_id}", n_words))
    for item_id, n_words in enumerate([2, 3, 4, 5, 9, 14, 19, 20, 37, 70, 300])
]
BENCHMARK_ITEMS += [
    BENCHMARK_ITEMS[5],
    (50, BENCHMARK_ITEMS[5][1].upper()),
    (None, prose("no id", 12)),
    (51, None),
    (52, ""),
    (53, "la " * 30),
]


def build_corpus() -> list[tuple]:
    rng = random.Random(0)
    rows = []
    for doc_id in range(150):
        words = (rng.choice(BENCHMARK_ITEMS)[1] or "").split()
        words = words[: len(words) - rng.choice([0, 0, 1, 2, 3, len(words) // 5])]
        if words and doc_id % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        separator = rng.choice([" ", ",\n"])
        rows.append(
            (
                doc_id,
                f"{prose(doc_id, 30)}: {separator.join(words).title()}. {prose(-doc_id, 30)}",
            )
        )
    return [
        *rows,
        rows[1],
        (200, None),
        (201, ""),
        (None, BENCHMARK_ITEMS[6][1]),
        (1, "clean"),
        (202, f"{prose(1, 500) * 200} {BENCHMARK_ITEMS[4][1]}"),
    ]


def reference_matches(text: str | None) -> set[tuple]:
    def build_shingles(content: str | None, width: int) -> set[tuple]:
        words = re.findall(r"\w+", (content or "").lower())
        return set(zip(*(words[shift:] for shift in range(width)), strict=False))

    doc_shingles = {width: build_shingles(text, width) for width in (3, 4, 5)}
    matches = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        if (width := min(len((item_text or "").split()), 5)) >= 3:
            item_shingles = build_shingles(item_text, width)
            if 5 * len(item_shingles & doc_shingles[width]) >= 4 * len(item_shingles):
                matches.add(
                    (
                        item_id,
                        len(item_shingles & doc_shingles[width]) / len(item_shingles),
                    )
                )
    return matches


@pytest.mark.parametrize("broadcast", [True, False])
def test_contained_items_match_reference(session, broadcast):
    if not broadcast:
        session = session.newSession()
        for name, value in {
            BROADCAST_VALUES_SETTING: 0,
            HOT_KEY_ROWS_SETTING: 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }.items():
            session.conf.set(name, value)
    expected = [
        (doc_id, *match)
        for doc_id, text in set(build_corpus())
        for match in reference_matches(text)
    ]
    assert {0.8, 1.0} < {containment for *_, containment in expected}
    docs_df = with_clashing_columns(create_documents_df(session, build_corpus()))
    items_df = with_clashing_columns(
        create_df(session, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert sort_rows(
        tuples(decontamination.find_contained_items(docs_df, items_df))
    ) == sort_rows(expected)


def test_flags_contaminated_rows_and_preserves_clean_rows(session):
    docs_df = with_clashing_columns(create_documents_df(session, build_corpus()))
    items_df = create_df(session, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    expected = [
        (doc_id, text, bool(reference_matches(text))) for doc_id, text in build_corpus()
    ]
    assert sort_rows(
        tuples(
            decontamination.flag_contaminated(docs_df, items_df),
            "doc_id",
            "text",
            "contaminated",
        )
    ) == sort_rows(expected)
    clean_df = decontamination.drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(tuples(clean_df, "doc_id", "text")) == sort_rows(
        [row[:2] for row in expected if not row[2]]
    )


def test_handles_empty_input(session):
    assert (
        decontamination.drop_contaminated(
            create_documents_df(session, [(1, "a b c d e")]),
            create_df(session, BENCHMARK_SCHEMA, []),
        ).count()
        == 1
    )
    assert decontamination.find_contained_items(
        create_documents_df(session, []),
        create_df(session, BENCHMARK_SCHEMA, BENCHMARK_ITEMS),
    ).isEmpty()
