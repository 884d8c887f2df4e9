"""Command-line entry points that publish the output of a corpus query or a multi-stage pipeline."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderloom.llm import queries
from orderloom.llm.jobs import Stage, publish_stages
from orderloom.session import get_session
from orderloom.sources.scratch import intermediates
from orderloom.sources.store import Store

QUERIES = {
    query.__name__: query
    for query in (
        queries.extract_main_text,
        queries.cut_repeated_spans,
        queries.identify_languages,
        queries.score_toxicity,
        queries.round_trip_tokens,
        queries.find_benchmark_items,
        queries.judge_by_perplexity,
        queries.pseudonymize_documents,
        queries.group_near_duplicates,
        queries.judge_by_rules,
    )
}


def run_query(argv: Sequence[str] | None = None) -> int:
    """Publish the full result of a query under its name, and print the output path."""
    parser = argparse.ArgumentParser(
        prog="orderloom.llm", description=run_query.__doc__
    )
    parser.add_argument(
        "query", choices=sorted(QUERIES), metavar="query", help="one of: %(choices)s"
    )
    spark, args = _start(parser, argv)
    query = QUERIES[args.query]
    if query is queries.pseudonymize_documents:
        _require_secret(parser, spark)
    with intermediates():
        release = Store(spark, args.output).publish(
            {args.query: query(spark, args.data_dir)}
        )
    print(release.path(args.query))
    return 0


def run_stages(stages: Sequence[Stage], argv: Sequence[str] | None = None) -> int:
    """Publish the result of each stage, and print its document count and output path."""
    parser = argparse.ArgumentParser(description=run_stages.__doc__)
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that the latest run finished",
    )
    spark, args = _start(parser, argv)
    _require_secret(parser, spark)
    for name, docs in publish_stages(
        spark, stages, args.data_dir, args.output, args.resume
    ).items():
        print(name, docs.count(), Store(spark, args.output).path(name), sep="\t")
    return 0


def _start(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None
) -> tuple[SparkSession, argparse.Namespace]:
    parser.add_argument(
        "data_dir",
        help="folder with documents, labels, benchmark and pages as NAME.parquet",
    )
    parser.add_argument("output", help="folder in which the results are published")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    return (
        get_session(parser.prog, dict(setting.split("=", 1) for setting in args.conf)),
        args,
    )


def _require_secret(parser: argparse.ArgumentParser, spark: SparkSession) -> None:
    if not spark.conf.get(queries.SECRET_SETTING, None):
        parser.error(
            f"set {queries.SECRET_SETTING}, or anyone could undo the published pseudonyms"
        )
