"""Process mining on the updates: each order's sequence of activities from header to payment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import whole_seconds_between
from orderloom.functions.references import extract_order_ref
from orderloom.functions.text import empty_as_null, has_status
from orderloom.model import REF_WIDTH, VERSION_COLUMNS
from orderloom.operators import (
    concatenate_sorted,
    hot_keys,
    in_order,
    lookup,
    previous,
    running_sum,
)
from orderloom.plans.feed.cleansing import is_line
from orderloom.sources.scratch import intermediates, stage


def order_paths(updates: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Return each order's ``path`` (e.g. ``header>line>invoiced>paid``), ``n_updates`` and duration in ``seconds``.

    Steps are ordered by event time, and consecutive duplicates are collapsed. Redelivered updates are ignored.
    """
    activity = (
        F.when(~is_line(), "header")
        .when(empty_as_null("invoice_reference").isNull(), "line")
        .when(has_status("invoice_status", "PAID"), "paid")
        .when(F.col("invoice_hold_reason") != "", "held")
        .otherwise("invoiced")
    )
    order_ref = extract_order_ref("order_ref", ref_width).alias("order_ref")
    events = stage(
        updates.filter(F.col("order_ref") != "")
        .select(order_ref, *VERSION_COLUMNS, activity.alias("path"))
        .distinct()
    )
    (hot,) = hot_keys(events, "order_ref")
    with_previous = in_order(
        events, per=["order_ref"], by=VERSION_COLUMNS, hot=hot, before=previous("path")
    )
    steps = stage(
        with_previous.filter(~F.col("before.path").eqNullSafe(F.col("path"))).drop(
            "before"
        )
    )
    seconds = whole_seconds_between(F.min("changed_at"), F.max("changed_at"))
    order_stats = events.groupBy("order_ref").agg(
        F.count("*").alias("n_updates"), seconds.alias("seconds")
    )
    paths = concatenate_sorted(
        steps, "path", per=["order_ref"], separator=">", by=VERSION_COLUMNS, hot=hot
    )
    return paths.join(order_stats, "order_ref")


def order_process_paths(updates: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Return each path's order and update counts, share of all orders, and exact median and 90th percentile duration.

    Orders may be skewed towards one path, so the percentiles use a running count of durations computed in slices.
    """

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("n_up_to") * 100 >= F.col("n_orders") * percent, F.col("seconds")
            )
        )

    with intermediates() as scope:
        by_duration = order_paths(updates, ref_width).groupBy("path", "seconds")
        durations = scope.result(
            by_duration.agg(
                F.count("*").alias("n"), F.sum("n_updates").alias("n_updates")
            )
        )
    (hot,) = hot_keys(durations, "path")
    running_counts = in_order(
        durations, per=["path"], by=["seconds"], hot=hot, n_up_to=running_sum("n")
    )
    return (
        lookup(
            running_counts,
            durations.groupBy("path").agg(F.sum("n").alias("n_orders")),
            "path",
            "inner",
            hot,
        )
        .withColumn("share", F.col("n_orders") / durations.agg(F.sum("n")).scalar())
        .groupBy("path", "n_orders")
        .agg(
            F.sum("n_updates").alias("n_updates"),
            F.max("share").alias("share"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
        )
    )
