"""Feed corrections that reduce rejected rows, applied only when the correct value can be inferred from the feed."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators import KeyFilter, lookup
from orderloom.plans.feed.suppliers import (
    SUPPLIER_TO_FEED_COLUMN,
    normalized_supplier_name,
    supplier_fields,
    supplier_golden_records,
)
from orderloom.sources.scratch import stage


class RepairResult(NamedTuple):
    """A repaired ``feed`` and its ``corrections`` as ``(src_row, column_name, old_value, new_value)``."""

    feed: DataFrame
    corrections: DataFrame


def repair_feed(feed: DataFrame) -> RepairResult:
    """Apply each supplier's golden record to its rows, and trim and uppercase order references.

    A single inconsistent address makes a supplier's name ambiguous and blocks all its orders and their
    lines, so this recovers far more rows than it modifies. Amounts and dates are never imputed, and
    replacement values that would not fit their column are never used.

    Each distinct supplier variant is compared with its golden record once. Only rows that may need a
    correction are joined to the golden records; all others pass through without a shuffle.
    """
    supplier_columns = list(SUPPLIER_TO_FEED_COLUMN.values())
    variants = stage(feed.groupBy(*supplier_columns).count())
    golden_records = supplier_golden_records(
        variants, storable_only=True, weight="count"
    )
    golden_lookup = stage(
        golden_records.select(
            "name_key", F.struct(*SUPPLIER_TO_FEED_COLUMN).alias("golden")
        )
    )

    def with_golden_record(df: DataFrame) -> DataFrame:
        return lookup(
            df.withColumn("name_key", normalized_supplier_name()),
            golden_lookup,
            "name_key",
        )

    supplier_updates = {
        SUPPLIER_TO_FEED_COLUMN[name]: _value_if_changed(
            old_value, F.col("golden")[name]
        )
        for name, old_value in supplier_fields().items()
    }
    mismatched_variants = (
        with_golden_record(variants)
        .filter(F.coalesce(*supplier_updates.values()).isNotNull())
        .select(*supplier_columns)
    )
    flagged = KeyFilter(mismatched_variants).mark(feed, "_stray")
    may_need_repair = F.col("_stray") | ~F.upper(F.trim("order_ref")).eqNullSafe(
        F.col("order_ref")
    )
    candidates = with_golden_record(stage(flagged.filter(may_need_repair)))

    # Uppercase ASCII letters only, since uppercasing other characters can lengthen the string.
    normalized_ref = F.translate(F.trim("order_ref"), ascii_lowercase, ascii_uppercase)
    new_values = {
        "order_ref": _value_if_changed(F.col("order_ref"), normalized_ref)
    } | supplier_updates
    repaired = candidates.withColumns(
        {name: F.coalesce(new_value, name) for name, new_value in new_values.items()}
    )
    correction_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("old_value"),
            new_value.alias("new_value"),
        )
        for name, new_value in new_values.items()
    )
    return RepairResult(
        flagged.filter(~may_need_repair)
        .select(*feed.columns)
        .union(repaired.select(*feed.columns)),
        candidates.select("src_row", F.inline(F.array(*correction_structs))).filter(
            F.isnotnull("new_value")
        ),
    )


def _value_if_changed(old_value: Column, new_value: Column) -> Column:
    return F.when(~new_value.eqNullSafe(old_value), new_value)
