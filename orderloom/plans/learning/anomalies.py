"""Detect invoices that are anomalous for their supplier.

Uses a histogram-based outlier score (HBOS; Goldstein and Dengel, 2012) with per-supplier histograms.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.references import extract_invoice_order_ref
from orderloom.model import REF_WIDTH, Tables
from orderloom.operators import in_order, lookup, row_number
from orderloom.plans.learning.features import enrich_invoices
from orderloom.sources.scratch import stage

# Smooth each supplier's histogram with this many pseudo-counts, allocated according to the global distribution.
_PRIOR_INVOICES = 20


def score_invoice_anomalies(tables: Tables, ref_width: int = REF_WIDTH) -> DataFrame:
    """Rank all invoice rows by descending anomaly score.

    Each invoice is binned on four features: ``amount``, ``price`` relative to the order line,
    ``timing`` relative to the order date and ``reference`` format. A feature scores 0 in the
    supplier's most frequent bin, plus 1 for each halving of the bin's frequency. ``anomaly_score``
    is the sum of the four scores, and ``main_signal`` is the bin that contributes most, if any.
    """
    feature_bins = _build_feature_bins(ref_width)
    invoice_cols = (
        "inv_reference",
        "inv_seq",
        "supplier_id",
        "order_ref",
        "inv_date",
        "inv_amount",
    )
    invoices = stage(
        enrich_invoices(tables).select(
            *invoice_cols, *(expr.alias(name) for name, expr in feature_bins.items())
        )
    )

    scores = {
        f"{feature}_score": F.zeroifnull(F.col("scores")[F.col(feature)])
        for feature in feature_bins
    }
    signals = (
        F.struct(F.col(f"{feature}_score").alias("score"), F.col(feature).alias("band"))
        for feature in feature_bins
    )
    # Wrap the join key in a struct to make it null-safe, so invoices without a supplier form their own group.
    invoices = invoices.withColumn("supplier", F.struct("supplier_id"))
    scored = stage(
        lookup(
            invoices,
            stage(_compute_bin_scores(invoices, list(feature_bins))),
            "supplier",
        )
        .withColumns(scores)
        .select(
            *invoice_cols,
            *scores,
            F.round(sum(map(F.col, scores)), 3).alias("anomaly_score"),
            F.when(F.greatest(*scores) > 0, F.greatest(*signals)["band"]).alias(
                "main_signal"
            ),
        )
    )
    return in_order(
        scored,
        by=[F.negate("anomaly_score"), "inv_reference", "inv_seq"],
        position=row_number(),
    )


def _build_feature_bins(ref_width: int) -> dict[str, Column]:
    """Map each feature to a readable bin label, which is null when a value needed for comparison is missing.

    There are a few dozen bins in total, and labels are unique across features.
    """
    amount = F.col("inv_amount")
    line_amount = F.col("line_amount")
    lag_days = F.datediff("inv_date", "order_date")

    def format_log_bin(template: str, value: Column, base: int) -> Column:
        lower_bound = F.pow(F.lit(base), F.floor(F.log(float(base), value + 0.5))).cast(
            "bigint"
        )
        return F.replace(
            F.lit(template),
            F.lit("{}"),
            F.concat_ws(" to ", lower_bound, lower_bound * base - 1),
        )

    return {
        "amount": F.when(amount >= 1, format_log_bin("amount of {}", amount, 4))
        .when(amount == 0, "amount of zero")
        .when(amount < 0, "negative amount")
        .otherwise("no amount"),
        "price": F.when(amount == line_amount, "billed as ordered")
        .when(
            F.abs(amount) >= F.abs(line_amount) * 1.5,
            "billed at least 50% over the line",
        )
        .when(amount > line_amount, "billed over the line")
        .when(amount < line_amount, "billed under the line"),
        "timing": F.when(
            lag_days >= 1, format_log_bin("{} days after the order", lag_days, 2)
        )
        .when(lag_days == 0, "dated on the day of the order")
        .when(lag_days < 0, "dated before the order"),
        "reference": F.when(F.isnull("order_ref"), "on no line")
        .when(
            extract_invoice_order_ref("inv_reference", ref_width) != F.col("order_ref"),
            "names another order",
        )
        .when(
            ~F.col("inv_reference").startswith(
                F.when(amount < 0, "CRN_").otherwise("INV_")
            ),
            "unfitting prefix",
        )
        .when(F.isnull("inv_ref_pay"), "no payment number")
        .otherwise("regular reference"),
    }


def _compute_bin_scores(invoices: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Return one row per ``supplier`` with a map from each of its observed bins to that bin's score."""
    unpivoted = invoices.unpivot("supplier", feature_cols, "aspect", "band")
    bin_counts = stage(
        unpivoted.filter(F.isnotnull("band"))
        .groupBy("supplier", "aspect", "band")
        .count()
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("aspect"))
    global_shares = (
        bin_counts.groupBy("aspect", "band")
        .agg(F.sum("count").alias("n"))
        .select("band", share.alias("share"))
    )

    # Use leave-one-out counts so that an invoice does not lower its own anomaly score.
    smoothed_count = F.col("count") - 1 + F.col("share") * _PRIOR_INVOICES
    score = F.round(
        F.log2(
            F.max(smoothed_count).over(Window.partitionBy("supplier", "aspect"))
            / smoothed_count
        ),
        3,
    )
    return (
        bin_counts.join(F.broadcast(global_shares), "band")
        .withColumn("score", score)
        .groupBy("supplier")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "score"))).alias(
                "scores"
            )
        )
    )
