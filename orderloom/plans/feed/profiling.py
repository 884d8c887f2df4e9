"""Feed profiling and data quality metrics."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import parse_date
from orderloom.functions.display import format_month, rollup_periods, format_year
from orderloom.functions.references import extract_order_ref
from orderloom.functions.text import empty_as_null, normalize_text, has_lookalike
from orderloom.functions.votes import weighted_mode
from orderloom.model import FEED_AMOUNT_COLUMNS, FEED_COLUMNS, REF_WIDTH
from orderloom.plans.feed.cleansing import (
    has_invalid_amount,
    has_invalid_date,
    clean_amounts,
    is_line,
)

# 2^14 registers give a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14

# Each month's sketches are first merged into this many groups, so no single task has to merge them all.
_SKETCH_GROUPS = 128


def profile_feed(feed: DataFrame) -> DataFrame:
    """Profile each column's missing and distinct counts, maximum length and most frequent value.

    Headers and lines are profiled separately. All metrics are exact and derive from value counts
    computed in a single scan.
    """
    value_counts = (
        feed.withColumn("row_kind", F.when(is_line(), "line").otherwise("header"))
        .unpivot("row_kind", list(FEED_COLUMNS), "column_name", "value")
        .groupBy("row_kind", "column_name", "value")
        .count()
    )
    value = F.col("value")
    is_non_empty = value != ""

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    return value_counts.groupBy("row_kind", "column_name").agg(
        F.sum("count").alias("n_rows"),
        F.sum(row_count_if(value.isNull())).alias("n_null"),
        F.sum(row_count_if(value == "")).alias("n_empty"),
        F.count_if(is_non_empty).alias("n_distinct"),
        F.max(F.when(is_non_empty, F.length(value))).alias("max_length"),
        weighted_mode(value, "count", among=is_non_empty).alias("top_value"),
        F.max(row_count_if(is_non_empty)).alias("top_count"),
    )


def supplier_feed_quality(feed: DataFrame) -> DataFrame:
    """Count rows with typos or unparseable values per supplier name, and compute the share of clean rows."""
    flagged = clean_amounts(
        feed.withColumns(
            {f"{name}_typo": has_lookalike(name) for name in FEED_AMOUNT_COLUMNS}
        )
    )
    error_flags = {
        "n_amount_typos": reduce(
            or_,
            (
                F.col(f"{name}_typo") & ~F.col(f"{name}_invalid")
                for name in FEED_AMOUNT_COLUMNS
            ),
        ),
        "n_bad_amounts": has_invalid_amount(),
        "n_bad_dates": has_invalid_date(),
        "n_phone_typos": has_lookalike("supp_contact_number"),
    }
    return (
        flagged.withColumns(error_flags)
        .groupBy(empty_as_null("supplier_name").alias("supplier_name"))
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(name).alias(name) for name in error_flags),
            (F.count_if(~reduce(or_, map(F.col, error_flags))) / F.count("*")).alias(
                "clean_share"
            ),
        )
    )


def approx_distinct_invoices(feed: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Estimate distinct invoices, orders and suppliers on invoiced lines per month, per year and overall.

    HyperLogLog sketches are built by month in a single pass, then unioned for the yearly and overall estimates.
    """
    sketch_inputs = {
        "n_invoices": F.col("invoice_reference"),
        "n_orders": empty_as_null(extract_order_ref("order_ref", ref_width)),
        "n_suppliers": empty_as_null("supplier_name"),
    }
    monthly_sketches = (
        feed.filter(is_line() & (F.col("invoice_reference") != ""))
        .withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy(F.trunc(parse_date("invoice_date"), "month").alias("month"), "group")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(column, _SKETCH_LG_CONFIG_K).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period",
            F.explode(
                rollup_periods("month", format_month("month"), format_year("month"))
            ),
        )
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def frequent_line_descriptions(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts of descriptions that appear on at least ``min_share`` of the lines with a description."""
    description_counts = (
        feed.filter(is_line() & (F.trim("order_description") != ""))
        .groupBy(normalize_text("order_description").alias("description"))
        .agg(F.count("*").alias("n_lines"))
    )
    return description_counts.filter(
        F.col("n_lines")
        >= description_counts.agg(F.sum("n_lines") * min_share).scalar()
    )
