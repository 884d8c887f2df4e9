"""Read executed plans from the Spark event log, since a returned DataFrame's plan shows only a job's last step."""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import SparkSession


class QueryTrace:
    """The final physical plans and metrics of all queries executed by ``job``."""

    def __init__(self, spark: SparkSession, job: Callable[[], object]):
        (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
            "local-*"
        )
        start_offset = self._flushed_size(spark, log_path)
        job()
        self._flushed_size(spark, log_path)
        self._plans = {}
        self._metrics = Counter()
        self.rows_written = 0
        with log_path.open("rb") as log_file:
            log_file.seek(start_offset)
            for event in map(json.loads, log_file):
                if "sparkPlanInfo" in event:
                    self._plans[event["executionId"]] = event["sparkPlanInfo"]
                self.rows_written += (
                    event.get("Task Metrics", {})
                    .get("Output Metrics", {})
                    .get("Records Written", 0)
                )
                for metric in event.get("Task Info", {}).get("Accumulables", []):
                    if metric.get("Metadata") == "sql":
                        self._metrics[metric["ID"]] += int(metric["Update"])

    def nodes(self, text: str, under: dict | None = None) -> list[dict]:
        """Return the plan nodes whose description or file location contains ``text``."""
        all_nodes = (
            node
            for plan in ([under] if under else self._plans.values())
            for node in _walk_plan(plan)
        )
        return [
            node
            for node in all_nodes
            if text in node["simpleString"] + node["metadata"].get("Location", "")
        ]

    def total(
        self, nodes: list[dict], metric_name: str = "number of output rows"
    ) -> int:
        """Sum a metric over ``nodes``, counting reused nodes only once."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node in nodes
            for metric in node["metrics"]
            if metric["name"] == metric_name
        }
        return sum(self._metrics[accumulator_id] for accumulator_id in accumulator_ids)

    def rows_read(self, path_part: str) -> int:
        """Return the total output row count of all file scans matching ``path_part``."""
        return self.total(
            [
                node
                for node in self.nodes(path_part)
                if node["nodeName"].startswith("Scan")
            ]
        )

    @staticmethod
    def _flushed_size(spark: SparkSession, log_path: Path) -> int:
        """Flush the event log and return its size. Runs an empty query because Spark flushes when a query ends."""
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return log_path.stat().st_size


def _walk_plan(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _walk_plan(child)
