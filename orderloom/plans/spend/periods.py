"""Spend over time. Orders are pre-aggregated by supplier and month to avoid skew from high-volume suppliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.amounts import coalesce_zero, total, sum_or_zero
from orderloom.functions.dates import month_index
from orderloom.functions.display import (
    format_month,
    rollup_periods,
    format_quarter,
    format_year,
)
from orderloom.model import TOTAL_TYPE


def spend_rollup(orders: DataFrame) -> DataFrame:
    """Roll up order counts and totals by supplier and period (month, quarter, year and ``all``).

    Rows with a null ``supplier_id`` are subtotals across all suppliers.
    """
    monthly_spend = orders.groupBy(
        "supplier_id", F.trunc("order_date", "month").alias("month")
    ).agg(
        F.count("*").alias("n_orders"),
        F.sum("total_amount").alias("amount"),
        F.max("total_amount").alias("largest"),
    )
    periods = rollup_periods(
        "month", format_month("month"), format_quarter("month"), format_year("month")
    )
    return (
        monthly_spend.withColumn("period", F.explode(periods))
        .groupingSets([["supplier_id", "period"], ["period"]], "supplier_id", "period")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            total("amount").alias("order_total"),
            F.max("largest").alias("largest_order"),
        )
    )


def supplier_monthly_trend(orders: DataFrame) -> DataFrame:
    """Return monthly spend per supplier with month-over-month change, trailing 3-month and year-to-date totals.

    Missing months between a supplier's first and last order are zero-filled.
    """
    month_window = Window.partitionBy("supplier_id").orderBy("month_start")
    active_months = (
        orders.filter(F.isnotnull("order_date"))
        .groupBy("supplier_id", F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_orders"), sum_or_zero("total_amount").alias("amount")
        )
    )
    # Fill gaps by exploding each active month into one row per month until the next active month.
    n_gap_months = (
        month_index(F.lead("month_start").over(month_window))
        - month_index("month_start")
        - 1
    )
    is_active = F.col("months_on") == 0
    filled_months = (
        active_months.withColumn("n_quiet", F.zeroifnull(n_gap_months))
        .withColumn("months_on", F.explode(F.sequence(F.lit(0), "n_quiet")))
        .select(
            "supplier_id",
            F.add_months("month_start", F.col("months_on")).alias("month_start"),
            F.when(is_active, F.col("n_orders")).otherwise(0).alias("n_orders"),
            coalesce_zero(F.when(is_active, F.col("amount"))).alias("amount"),
        )
    )
    ytd_window = Window.partitionBy("supplier_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return filled_months.withColumns(
        {
            "amount_change": (
                F.col("amount") - F.lag("amount").over(month_window)
            ).cast(TOTAL_TYPE),
            "trailing_3m": F.sum("amount")
            .over(month_window.rowsBetween(-2, 0))
            .cast(TOTAL_TYPE),
            "year_to_date": F.sum("amount").over(ytd_window).cast(TOTAL_TYPE),
        }
    )


def forecast_supplier_spend(orders: DataFrame, n_months: int = 3) -> DataFrame:
    """Forecast each supplier's monthly spend for ``n_months`` after the last order using a least-squares trend.

    All suppliers share the same date range, and months without orders count as 0. Those months do not
    affect the regression sums, so two exact sums per supplier suffice and no date spine is needed.
    """
    dated_orders = orders.filter(F.isnotnull("order_date"))
    amount = F.zeroifnull("total_amount")
    date_range = dated_orders.agg(
        F.struct(F.min("order_date").alias("start"), F.max("order_date").alias("end"))
    )
    regression_sums = (
        dated_orders.groupBy("supplier_id")
        .agg(
            F.sum(amount).alias("spend"),
            F.sum(amount * month_index("order_date")).alias("moment"),
        )
        .withColumn("history", date_range.scalar())
    )
    first_month = month_index("history.start")
    last_month = month_index("history.end")
    n_periods = (last_month - first_month + 1).cast("double")
    twice_covariation = (
        2 * F.col("moment") - (first_month + last_month) * F.col("spend")
    ).cast("double")
    slope = F.when(
        n_periods > 1, 6 * twice_covariation / (n_periods * (n_periods * n_periods - 1))
    ).otherwise(0.0)
    trend = F.col("spend").cast("double") / n_periods + F.col("slope") * (
        (n_periods - 1) / 2 + F.col("ahead")
    )
    return (
        regression_sums.withColumn("slope", slope)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(n_months), F.lit(1))))
        .select(
            "supplier_id",
            F.add_months(F.trunc("history.end", "month"), F.col("ahead")).alias(
                "month_start"
            ),
            "slope",
            F.greatest(trend, F.lit(0.0)).alias("forecast"),
        )
    )


def approx_order_total_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2_500,
) -> DataFrame:
    """Estimate order total percentiles per year and overall, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "total_amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        orders.filter(F.isnotnull("total_amount"))
        .withColumn(
            "period", F.explode(rollup_periods("order_date", format_year("order_date")))
        )
        .groupBy("period")
        .agg(F.count("*").alias("n_orders"), quantiles.alias("amount"))
        .select(
            "period",
            "n_orders",
            F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "amount")),
        )
        .select("period", "percent", "n_orders", "amount")
    )
