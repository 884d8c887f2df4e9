"""Jobs that prepare a feed for loading."""

from pyspark.sql import DataFrame

from orderloom.operators import compacted
from orderloom.plans.feed.cleansing import dedupe_feed
from orderloom.plans.feed.repair import RepairResult, repair_feed
from orderloom.sources.feed import Extract
from orderloom.sources.store import Store


def stage_extract(extract: Extract, output_path: str) -> Extract:
    """Publish an extract's parsed records as ``staged_feed`` and the rest as ``malformed_lines``."""
    datasets = {
        "staged_feed": extract.records,
        "malformed_lines": compacted(extract.malformed),
    }
    release = Store(extract.records.sparkSession, output_path).publish(datasets)
    return Extract(*map(release.read, datasets))


def write_deduplicated_feed(feed: DataFrame, output_path: str) -> DataFrame:
    """Deduplicate the feed, keeping first occurrences, and publish it as ``deduplicated_feed`` for migration."""
    release = Store(feed.sparkSession, output_path).publish(
        {"deduplicated_feed": dedupe_feed(feed)}
    )
    return release.read("deduplicated_feed")


def write_repaired_feed(feed: DataFrame, output_path: str) -> RepairResult:
    """Publish ``repaired_feed`` for migration and ``feed_corrections`` as its audit trail."""
    result = repair_feed(feed)
    datasets = {
        "repaired_feed": result.feed,
        "feed_corrections": compacted(result.corrections),
    }
    release = Store(feed.sparkSession, output_path).publish(datasets)
    return RepairResult(*map(release.read, datasets))
