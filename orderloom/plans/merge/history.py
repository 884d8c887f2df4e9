"""Supplier details as a type 2 slowly changing dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators import (
    following,
    in_order,
    latest_per_key,
    previous,
    row_number,
)
from orderloom.plans.feed.suppliers import CONTACT_FIELDS, extract_valid_suppliers
from orderloom.sources.scratch import stage


def supplier_history(updates: DataFrame) -> DataFrame:
    """Return one row per supplier name and validity period of its contact details.

    Versions are numbered from 1 and are contiguous; the current one has a null ``valid_to``.
    Reverting to earlier details starts a new version.
    """
    supplier_updates = extract_valid_suppliers(updates, "changed_at", "update_id")
    deduplicated = stage(
        latest_per_key(supplier_updates, ["supplier_name", "changed_at"], ["update_id"])
    )
    window_args = {"per": ["supplier_name"], "by": ["changed_at"]}

    with_previous = in_order(
        deduplicated, **window_args, before=previous(*CONTACT_FIELDS)
    )
    changes = stage(
        with_previous.filter(
            ~F.col("before").eqNullSafe(F.struct(*CONTACT_FIELDS))
        ).drop("before")
    )
    return in_order(
        changes, **window_args, version=row_number(), after=following("changed_at")
    ).select(
        "supplier_name",
        F.col("version").cast("int"),
        *CONTACT_FIELDS,
        F.col("changed_at").alias("valid_from"),
        F.col("after.changed_at").alias("valid_to"),
    )
