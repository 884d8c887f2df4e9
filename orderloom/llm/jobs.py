"""Build a corpus in an output directory, checkpointing each stage so that an interrupted job can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.queries import read_table
from orderloom.sources.scratch import intermediates
from orderloom.sources.store import Store

_log = logging.getLogger(__name__)

# A stage name and a transform that takes the session, the previous stage's documents and the data directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def publish_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_dir: str,
    resume: bool = False,
) -> dict[str, DataFrame]:
    """Run ``stages`` on ``documents`` in ``data_dir``, publishing each result to ``output_dir`` under its stage name.

    With ``resume``, stages completed by the latest run are skipped, so the inputs and settings must be
    unchanged since that run. Stale outputs of later stages from earlier runs are never reused.
    """
    stage_names = [name for name, _ in stages]
    if len(set(stage_names)) < len(stage_names):
        raise ValueError("each stage needs a name of its own")
    store = Store(spark, output_dir)
    n_completed = _count_completed_stages(store, stage_names) if resume else 0
    docs = (
        store.read(stage_names[n_completed - 1])
        if n_completed
        else read_table(spark, data_dir, "documents")
    )
    for name, transform in stages[n_completed:]:
        _log.info("starting the stage %s", name)
        with intermediates():
            docs = store.publish({name: transform(spark, docs, data_dir)}).read(name)
    return {name: store.read(name) for name in stage_names}


def _count_completed_stages(store: Store, stage_names: list[str]) -> int:
    """Count the latest run's completed stages from the newest stage release; each stage publishes one release."""
    newest_first = reversed(store.releases())
    return next(
        (
            count
            for release in newest_first
            for count, name in enumerate(stage_names, 1)
            if release.has(name)
        ),
        0,
    )
