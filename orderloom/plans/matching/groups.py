"""Group related suppliers and orders using connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import sum_or_zero
from orderloom.functions.text import normalize_text, normalize_alphanumeric
from orderloom.model import REF_WIDTH, Tables
from orderloom.operators import connected_components, hot_keys, lookup
from orderloom.plans.billing.orders import cross_billed_lines
from orderloom.sources.scratch import stage

# Shorter entries in a phone list are extensions or placeholders and cannot identify a supplier.
_MIN_PHONE_LENGTH = 7


def supplier_identity_groups(tables: Tables) -> DataFrame:
    """Group the suppliers that share a name, an email or a phone, directly or transitively.

    Each supplier is linked only to the lowest supplier ID for each of its identifiers. This gives the
    same components as linking all pairs, with only one edge per supplier and identifier.
    """
    identifiers = stage(
        tables.suppliers.select(
            "supplier_id", F.explode(supplier_identifiers()).alias("identifier")
        )
    )
    shared_identifiers = (
        identifiers.groupBy("identifier")
        .agg(F.min("supplier_id").alias("b"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    edges = lookup(
        identifiers, shared_identifiers, "identifier", "inner"
    ).withColumnRenamed("supplier_id", "a")
    components = connected_components(edges).withColumnRenamed("node", "supplier_id")

    spend = tables.orders.groupBy("supplier_id").agg(
        F.sum("total_amount").alias("spend")
    )
    members = stage(
        tables.suppliers.join(components, "supplier_id", "left")
        .join(spend, "supplier_id", "left")
        .select(
            "supplier_id",
            "spend",
            F.coalesce("component", "supplier_id").alias("component"),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("supplier_id").alias("group_id"),
        F.count("*").alias("group_size"),
        sum_or_zero("spend").alias("group_total"),
    )
    return lookup(members.drop("spend"), groups, "component").drop("component")


def cross_billed_order_groups(tables: Tables, ref_width: int = REF_WIDTH) -> DataFrame:
    """Group the orders whose lines are billed on one another's invoices; unlinked orders are excluded."""
    lines = cross_billed_lines(tables.order_lines, ref_width)
    edges = lines.select(
        F.col("order_ref").alias("a"), F.col("named_order_ref").alias("b")
    )
    for endpoint, hot in zip("ab", hot_keys(edges, "a", "b"), strict=True):
        edges = lookup(
            edges,
            tables.orders.select(F.col("order_ref").alias(endpoint)),
            endpoint,
            "left_semi",
            hot,
        )

    components = connected_components(edges).withColumnRenamed("node", "order_ref")
    members = stage(
        components.join(
            tables.orders.select("order_ref", "supplier_id", "total_amount"),
            "order_ref",
        )
    )
    groups = members.groupBy("component").agg(
        F.min("order_ref").alias("group_ref"),
        F.count("*").alias("n_orders"),
        F.count_distinct("supplier_id").alias("n_suppliers"),
        sum_or_zero("total_amount").alias("group_total"),
    )
    return lookup(members.select("order_ref", "component"), groups, "component").drop(
        "component"
    )


def supplier_identifiers() -> Column:
    """Return an array of a supplier's distinct ``name:``, ``email:`` and ``phone:`` identifiers."""
    phones = F.filter(
        F.split("contact_number", ","),
        lambda phone: F.length(phone) >= _MIN_PHONE_LENGTH,
    )
    name = F.concat(F.lit("name:"), normalize_alphanumeric("supplier_name"))
    email = F.concat(F.lit("email:"), normalize_text("email"))
    return F.array_union(
        F.array_compact(F.array(name, email)),
        F.transform(phones, lambda phone: F.concat(F.lit("phone:"), phone)),
    )
