"""Supplier comparisons and ordering pattern analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import coalesce_zero, total
from orderloom.functions.text import has_status
from orderloom.model import REF_WIDTH, TOTAL_TYPE, Tables
from orderloom.operators import in_order, lookup, row_number, running_sum
from orderloom.plans.billing.links import with_referenced_order, join_orders
from orderloom.plans.billing.orders import TO_FOLLOW_UP, TO_VERIFY, with_action
from orderloom.sources.scratch import stage

# Average a supplier's order rate over at least a year, so an initial burst does not become its own baseline.
_MIN_HISTORY_DAYS = 365


def supplier_spend_concentration(orders: DataFrame) -> DataFrame:
    """Rank suppliers and assign ABC classes: A covers the first 80% of spend, B the next 15% and C the rest."""
    spend = F.col("spend")
    supplier_spend = stage(
        orders.groupBy("supplier_id")
        .agg(total("total_amount").alias("spend"))
        .filter(spend > 0)
    )
    ranked = in_order(
        supplier_spend,
        by=[-spend, "supplier_id"],
        position=row_number(),
        so_far=running_sum("spend"),
    )
    total_spend = F.col("whole")
    preceding_spend = F.col("so_far") - spend
    return ranked.withColumn(
        "whole", supplier_spend.agg(F.sum("spend")).scalar()
    ).select(
        "supplier_id",
        "spend",
        "position",
        (F.col("so_far").cast("double") / total_spend.cast("double")).alias(
            "cumulative_share"
        ),
        F.when(preceding_spend * 100 < total_spend * 80, "A")
        .when(preceding_spend * 100 < total_spend * 95, "B")
        .otherwise("C")
        .alias("spend_class"),
    )


def approval_limit_splits(
    orders: DataFrame, limit: int, window_days: int = 3
) -> DataFrame:
    """Find orders to one supplier that are each below the approval ``limit`` but together reach it within ``window_days``.

    Overlapping windows that reach the limit are merged into one cluster, keyed by supplier and
    ``first_date``. Each order appears once, with its cluster's metrics. ``expected_orders`` is the
    supplier's baseline order count for a period of that length. ``surprise`` is the cluster's
    log-likelihood ratio against the baseline: near 0 for a supplier with daily orders, and above 5 for
    a burst that warrants review.

    Orders are pre-aggregated by day, so each window partition has at most one row per calendar day.
    """
    amount = F.col("total_amount")
    order_date = F.col("order_date")
    below_limit_orders = orders.filter(
        order_date.isNotNull()
        & (amount > 0)
        & (amount < limit)
        & ~has_status("ord_status", "CANCELLED")
    )
    daily_totals = below_limit_orders.groupBy("supplier_id", "order_date").agg(
        F.count("*").alias("n"), F.sum(amount).alias("amount")
    )

    supplier_window = Window.partitionBy("supplier_id")
    date_window = supplier_window.orderBy(F.unix_date(order_date))
    trailing_window = date_window.rangeBetween(1 - window_days, 0)
    cluster_window = Window.partitionBy("supplier_id", "first_date")
    history_days = F.greatest(
        F.datediff(
            F.max(order_date).over(supplier_window),
            F.min(order_date).over(supplier_window),
        )
        + 1,
        F.lit(_MIN_HISTORY_DAYS),
    )
    cluster_days = F.greatest(
        F.datediff("last_date", "first_date") + 1, F.lit(window_days)
    )
    observed = F.col("n_orders")
    expected = F.col("expected_orders")
    clusters = (
        daily_totals.withColumn(
            "daily_rate", F.sum("n").over(supplier_window) / history_days
        )
        .withColumn(
            "stretch_from",
            F.when(
                F.sum("amount").over(trailing_window) >= limit,
                F.min(order_date).over(trailing_window),
            ),
        )
        # A date starts a cluster if it is in a window that reaches the limit and no such window containing it starts earlier.
        .withColumn(
            "covered_from",
            F.min("stretch_from").over(date_window.rangeBetween(0, window_days - 1)),
        )
        .filter(F.isnotnull("covered_from"))
        .withColumn(
            "first_date",
            F.max(F.when(F.col("covered_from") == order_date, order_date)).over(
                date_window
            ),
        )
        .withColumn("last_date", F.max(order_date).over(cluster_window))
        .select(
            "supplier_id",
            "order_date",
            "first_date",
            "last_date",
            F.sum("n").over(cluster_window).alias("n_orders"),
            F.sum("amount")
            .over(cluster_window)
            .cast(TOTAL_TYPE)
            .alias("combined_total"),
            (F.col("daily_rate") * cluster_days).alias("expected_orders"),
        )
    )
    log_likelihood_ratio = F.when(
        observed > expected, observed * F.log(observed / expected) - observed + expected
    ).otherwise(0.0)
    candidate_orders = below_limit_orders.select(
        "supplier_id", "order_date", "order_ref", "total_amount"
    )
    return lookup(
        candidate_orders, clusters, ["supplier_id", "order_date"], "inner"
    ).withColumn("surprise", log_likelihood_ratio)


def supplier_scorecard(tables: Tables, ref_width: int = REF_WIDTH) -> DataFrame:
    """Return each supplier's order volume, counts of orders needing action, invoice hold rate and days to invoice."""
    order_metrics = (
        with_action(
            tables.orders.select("order_ref", "supplier_id", "total_amount"),
            tables,
            ref_width,
        )
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("total_amount").alias("order_total"),
            F.count_if(F.col("action") == TO_VERIFY).alias("n_to_verify"),
            F.count_if(F.col("action") == TO_FOLLOW_UP).alias("n_to_follow_up"),
        )
    )
    return (
        tables.suppliers.select("supplier_id", "supplier_name")
        .join(order_metrics, "supplier_id", "left")
        .join(_compute_invoice_metrics(tables, ref_width), "supplier_id", "left")
        .fillna(0, ["n_orders", "n_to_verify", "n_to_follow_up", "n_invoices"])
        .withColumn("order_total", coalesce_zero("order_total"))
    )


def _compute_invoice_metrics(tables: Tables, ref_width: int) -> DataFrame:
    """Compute each supplier's invoice count, hold rate and invoicing lag percentiles.

    Percentiles come from a histogram of lag in days, which is exact and stays small for any supplier.
    """
    invoices = with_referenced_order(tables.invoices, ref_width).select(
        "order_ref", "inv_date", F.isnotnull("inv_hold_reason").alias("held")
    )
    histogram = (
        join_orders(invoices, tables.orders, "supplier_id", "order_date")
        .groupBy("supplier_id", F.datediff("inv_date", "order_date").alias("lag"))
        .agg(F.count("*").alias("n_invoices"), F.count_if("held").alias("n_held"))
    )
    n_lags = F.sum(F.when(F.isnotnull("lag"), F.col("n_invoices")))
    cumulative_window = Window.partitionBy("supplier_id").orderBy("lag")
    supplier_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_lag_percentile(percentile: int) -> Column:
        return F.min(
            F.when(F.col("n_up_to") * 100 >= F.col("n_lags") * percentile, F.col("lag"))
        )

    return (
        histogram.withColumns(
            {
                "n_up_to": n_lags.over(cumulative_window),
                "n_lags": n_lags.over(supplier_window),
            }
        )
        .groupBy("supplier_id")
        .agg(
            F.sum("n_invoices").alias("n_invoices"),
            (F.sum("n_held") / F.sum("n_invoices")).alias("hold_rate"),
            compute_lag_percentile(50).alias("median_lag"),
            compute_lag_percentile(90).alias("p90_lag"),
        )
    )
