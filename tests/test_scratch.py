"""Tests for staged data cleanup and the sort order of exported part files."""

import pytest

from orderloom.session import run_concurrently
from orderloom.sources.scratch import intermediates, stage
from orderloom.sources.text_files import sortable_part_name


@pytest.fixture
def own_scratch(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_scope_deletes_intermediates_and_keeps_result(own_scratch, tmp_path):
    (tmp_path / "not ours").touch()
    with pytest.raises(OSError, match="stopped"), intermediates():
        with intermediates() as scope:
            (staged_df,) = run_concurrently(
                own_scratch, [lambda: stage(own_scratch.range(5))]
            )
            result_df = scope.result(staged_df.filter("id > 2"))
            assert len(list(tmp_path.glob("stage-*"))) == 2
        assert result_df.count() == 2 and len(list(tmp_path.glob("stage-*"))) == 1
        raise OSError("stopped")
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]


def test_part_file_names_sort_numerically_beyond_five_digits():
    part_numbers = [(9, 0), (10_001, 999), (10_001, 1_000), (99_999, 0), (100_000, 0)]
    names = [
        sortable_part_name(
            f"part-{task:05d}-0c1f3a77-c123-4b6d-9f10-c12345678901-c{file:03d}.txt"
        )
        for task, file in part_numbers
    ]
    assert sorted(names) == names
