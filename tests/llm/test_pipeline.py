"""Test the pipeline on a corpus with one test case per stage. The toxic word and card number are synthetic."""

import hashlib

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.llm.queries import read_table
from tests.llm.support import sort_rows, prose, with_clashing_columns
from tests.support import create_arrow_table, tuples

CARD_NUMBER = "4111111111111111"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, key string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_input_tables(data_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_applies_to_previous_stage_output(session, tmp_path):
    item_text = prose("item", 20)
    long_text = prose("long", 3_000)
    texts = {
        doc_id: prose(doc_id, 40, n_distinct=200) + ". You zyxxy" * (doc_id < 20)
        for doc_id in range(80)
    }
    # The first of these near-duplicates is dropped as toxic, so deduplication should keep the second.
    texts |= {
        100: f"{long_text} zyxxy",
        101: long_text,
        102: long_text.upper(),
        103: f"{long_text} more",
    }
    texts |= {
        104: f"{prose(104, 500)} {item_text} end",
        105: f"Pay with {CARD_NUMBER} today",
        106: None,
        107: "",
        None: prose(108, 30),
    }
    rows = [
        (doc_id, text, None, None, len(text or ""), "mine", "mine")
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id < 20)) for doc_id in range(80)]
    data_dir = write_input_tables(
        tmp_path,
        documents=[*rows, rows[30]],
        labels=labels,
        benchmark=[(1, item_text), (2, None)],
    )

    result = tuples(
        corpus_pipeline.run(session, data_dir),
        "doc_id",
        "text",
        "decoded_sha256",
        "score",
        "key",
    )
    output_texts = {doc_id: text for doc_id, text, *_ in result}
    assert len(output_texts) == len(result)
    assert CARD_NUMBER not in output_texts[105] and len(output_texts.pop(105)) == len(
        texts[105]
    )
    assert output_texts == {
        doc_id: texts[doc_id] for doc_id in [*range(20, 80), 101, 106, None]
    }
    assert all(
        rest == [hashlib.sha256((text or "").encode()).hexdigest(), "mine", "mine"]
        for _, text, *rest in result
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_preserves_clean_edge_case_rows(session, tmp_path, name, stage):
    long_text = prose("odd", 500) * 200
    unique_rows = [
        (1, None),
        (None, "no id", None, None, 5),
        (3, long_text, "en", "web", len(long_text)),
        (3, "same id", None, "", 7),
    ]
    duplicate_rows = [(2, "", None, None, 0), unique_rows[-1]]
    data_dir = write_input_tables(
        tmp_path,
        documents=unique_rows + duplicate_rows,
        labels=[(None,)],
        benchmark=[(None, prose("item", 20))],
    )
    docs_df = with_clashing_columns(read_table(session, data_dir, "documents"))

    result_df = stage(session, docs_df, data_dir)
    expected = tuples(docs_df)[
        : len(unique_rows) if name == "near_duplicates" else None
    ]
    assert sort_rows(tuples(result_df, *docs_df.columns)) == sort_rows(expected)
    assert result_df.dtypes == docs_df.dtypes or name == "tokens"


def test_pseudonymize_recomputes_n_chars_when_date_length_changes(session, tmp_path):
    texts = [f"Born on September {day}, 1970" for day in range(1, 9)]
    data_dir = write_input_tables(
        tmp_path, documents=[(1, text, None, None, len(text)) for text in texts]
    )
    pseudonymized_df = corpus_pipeline.pseudonymize(
        session, read_table(session, data_dir, "documents"), data_dir
    )
    rows = tuples(pseudonymized_df, "text", "n_chars")
    assert (
        all(len(text) == n_chars for text, n_chars in rows)
        and len({n_chars for _, n_chars in rows}) > 1
    )


def test_empty_input_returns_empty_corpus(session, tmp_path):
    result_df = corpus_pipeline.run(session, write_input_tables(tmp_path))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
