"""Extract, validate and reconcile the supplier details denormalized onto every feed row."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import coalesce_zero, parse_amount
from orderloom.functions.phones import normalize_phones
from orderloom.functions.text import empty_as_null, unicode_upper
from orderloom.functions.votes import weighted_mode
from orderloom.model import SUPPLIERS, column_widths
from orderloom.plans.feed.cleansing import is_line

# Maps each suppliers table column to its source column in the feed.
SUPPLIER_TO_FEED_COLUMN = {
    "supplier_name": "supplier_name",
    "contact_name": "supp_contact_name",
    "address": "supp_address",
    "contact_number": "supp_contact_number",
    "email": "supp_email",
}
CONTACT_FIELDS = ("contact_name", "address", "contact_number", "email")


def supplier_fields() -> dict[str, Column]:
    """Map supplier column names to feed expressions, normalizing phones and converting empty strings to null."""
    fields = {
        name: empty_as_null(column) for name, column in SUPPLIER_TO_FEED_COLUMN.items()
    }
    return fields | {"contact_number": normalize_phones("supp_contact_number")}


def supplier_reject_reason() -> Column:
    """Return the reject reason for a feed row's supplier: ``missing_value``, ``too_long`` or null if valid."""
    widths = column_widths()
    phone_col = SUPPLIER_TO_FEED_COLUMN["contact_number"]
    # Most phone lists can be validated without normalizing them: a leading digit is always preserved, and
    # uppercasing produces at most three characters per two bytes.
    can_skip_normalization = F.ascii(phone_col).between(ord("0"), ord("9")) & (
        F.octet_length(phone_col) <= widths["contact_number"] * 2 // 3
    )
    fields = SUPPLIER_TO_FEED_COLUMN | {
        "contact_number": F.when(can_skip_normalization, F.col(phone_col)).otherwise(
            normalize_phones(phone_col)
        )
    }
    required_lengths = (
        F.octet_length(column)
        for name, column in fields.items()
        if name in SUPPLIERS.required
    )
    has_missing_value = reduce(
        or_, (F.zeroifnull(length) == 0 for length in required_lengths)
    )
    too_long = (
        (F.octet_length(col) > widths[name]) & (F.length(col) > widths[name])
        for name, col in fields.items()
    )
    return F.when(has_missing_value, "missing_value").when(
        reduce(or_, too_long), "too_long"
    )


def normalized_supplier_name() -> Column:
    """Return ``supplier_name`` trimmed and uppercased, with repeated spaces collapsed."""
    return F.regexp_replace(unicode_upper(F.trim("supplier_name")), " +", " ")


def extract_valid_suppliers(feed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` followed by the supplier columns from each feed row with a valid supplier."""
    fields = (value.alias(name) for name, value in supplier_fields().items())
    return feed.filter(supplier_reject_reason().isNull()).select(
        *passthrough_cols, *fields
    )


def supplier_conflicts(feed: DataFrame) -> DataFrame:
    """Return supplier names with conflicting valid records, with the count and total of the orders they block."""

    def has_conflicting_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    conflicts = (
        extract_valid_suppliers(feed)
        .distinct()
        .groupBy("supplier_name")
        .agg(
            F.count("*").alias("n_variants"),
            F.concat_ws(
                ",",
                *(
                    F.when(has_conflicting_values(name), name)
                    for name in CONTACT_FIELDS
                ),
            ).alias("differing_fields"),
        )
        .filter(F.col("n_variants") > 1)
    )
    header_totals = (
        feed.filter(~is_line())
        .groupBy("supplier_name")
        .agg(
            F.count("*").alias("n_headers"),
            F.sum(parse_amount("order_total_amount")).alias("blocked_total"),
        )
    )
    return conflicts.join(header_totals, "supplier_name", "left").withColumns(
        {
            "n_headers": F.zeroifnull("n_headers"),
            "blocked_total": coalesce_zero("blocked_total"),
        }
    )


def supplier_golden_records(
    feed: DataFrame, storable_only: bool = False, weight: str | None = None
) -> DataFrame:
    """Build one golden record per normalized supplier name, using each field's most frequent value.

    With ``storable_only``, values that exceed their column width are excluded. For a pre-aggregated
    feed, ``weight`` names the row count column.
    """
    fields = supplier_fields()
    variants = (
        feed.filter(F.trim("supplier_name") != "")
        .groupBy(*(value.alias(name) for name, value in fields.items()))
        .agg(F.sum(weight or F.lit(1)).alias("count"))
        .withColumn("name_key", normalized_supplier_name())
    )
    value_counts = (
        variants.unpivot(["name_key", "count"], list(fields), "field", "value")
        .filter(F.isnotnull("value"))
        .groupBy("name_key", "field", "value")
        .agg(F.sum("count").alias("votes"))
    )
    field = F.col("field")

    def is_eligible(name: str) -> Column:
        return (
            (field == name) & (F.length("value") <= column_widths()[name])
            if storable_only
            else field == name
        )

    return value_counts.groupBy("name_key").agg(
        F.sum(F.when(field == "supplier_name", F.col("votes"))).alias("n_rows"),
        *(
            weighted_mode("value", "votes", among=is_eligible(name)).alias(name)
            for name in fields
        ),
    )
