"""Test publishing corpus results and resuming interrupted runs."""

import pytest
from pyspark.sql import functions as F

from orderloom.llm import cli, queries
from orderloom.llm.jobs import publish_stages
from orderloom.sources.store import Store
from tests.llm.support import create_documents_df, prose
from tests.support import tuples


@pytest.fixture(scope="module")
def data_dir(session, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(session, [(1, ""), (2, prose(2, 40))]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def command_session(session, monkeypatch):
    isolated_session = session.newSession()
    monkeypatch.setattr(cli, "get_session", lambda *_: isolated_session)
    return isolated_session


def appending(mark: str):
    return lambda spark, docs, data_dir: docs.filter("doc_id = 1").withColumn(
        "text", F.concat("text", F.lit(mark))
    )


def stopping(spark, docs, data_dir):
    raise InterruptedError


def test_resume_continues_latest_run_only(session, data_dir, tmp_path):
    def run_pipeline(*stage_fns, resume):
        stages = list(zip(("first", "second", "third"), stage_fns, strict=True))
        return tuples(
            publish_stages(session, stages, data_dir, str(tmp_path), resume)["third"],
            "text",
        )

    assert run_pipeline(*map(appending, "abc"), resume=True) == [("abc",)]
    with pytest.raises(InterruptedError):
        run_pipeline(appending("A"), stopping, stopping, resume=False)
    assert run_pipeline(stopping, *map(appending, "BC"), resume=True) == [("ABC",)]
    assert run_pipeline(stopping, stopping, stopping, resume=True) == [("ABC",)]


def test_rejects_duplicate_stage_names(session, data_dir, tmp_path):
    with pytest.raises(ValueError, match="name of its own"):
        publish_stages(session, [("same", stopping)] * 2, data_dir, str(tmp_path))


def test_publishes_result_under_query_name(command_session, data_dir, tmp_path, capsys):
    assert cli.run_query(["judge_by_rules", data_dir, str(tmp_path)]) == 0
    store = Store(command_session, str(tmp_path))
    assert capsys.readouterr().out.strip() == store.path("judge_by_rules")
    assert sorted(tuples(store.read("judge_by_rules"), "doc_id", "kept")) == [
        (1, False),
        (2, True),
    ]


def test_publishing_pseudonyms_requires_secret(
    command_session, data_dir, tmp_path, capsys
):
    stages = [("only", appending("!"))]
    path_args = [data_dir, str(tmp_path)]
    with pytest.raises(SystemExit):
        cli.run_query(["pseudonymize_documents", *path_args])
    with pytest.raises(SystemExit):
        cli.run_stages(stages, path_args)
    assert not list(tmp_path.iterdir())

    command_session.conf.set(queries.SECRET_SETTING, "made up for the test")
    assert cli.run_stages(stages, path_args) == 0
    assert capsys.readouterr().out.startswith("only\t1\t")
