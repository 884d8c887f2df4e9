"""Supplier entity resolution. A match requires both a similar name and a shared phone or email."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import normalize_alphanumeric
from orderloom.operators import connected_components, hot_keys, lookup
from orderloom.plans.matching.groups import supplier_identifiers
from orderloom.plans.matching.names import find_similar_names
from orderloom.sources.scratch import intermediates, stage


class SupplierMatches(NamedTuple):
    """Duplicate supplier records to merge, and possible matches that need manual review.

    ``merges`` maps each duplicate ``supplier_id`` to ``group_id``, the lowest ID in its group, with the evidence:
    the linked record (``matched_with``), their ``name_distance`` and their common identifier (``shared``).
    ``for_review`` lists identifiers ``shared`` by suppliers that remain separate, ``supplier_id`` and ``matched_with``.
    """

    merges: DataFrame
    for_review: DataFrame


def match_suppliers(suppliers: DataFrame) -> SupplierMatches:
    """Match records whose names are within two edits and that share a phone or email, and group them transitively.

    Neither condition is sufficient alone: firms in one building can share a phone number, and names are not unique.
    """
    name = normalize_alphanumeric("supplier_name").alias("name")
    identifier = F.explode(supplier_identifiers()).alias("shared")
    with intermediates() as scope:
        identifiers = stage(suppliers.select("supplier_id", name, identifier))
        edges = stage(
            _links(identifiers.dropna().filter(~F.col("shared").startswith("name:")))
        )
        components = connected_components(edges)
        group_ids = components.groupBy("component").agg(F.min("node").alias("group_id"))
        groups = lookup(components, group_ids, "component").select(
            F.col("node").alias("supplier_id"), "group_id"
        )

        symmetric_edges = edges.selectExpr(
            "stack(2, a, b, b, a) AS (supplier_id, matched_with)",
            "name_distance",
            "shared",
        )
        first_edge = F.min(F.struct("matched_with", "name_distance", "shared")).alias(
            "first"
        )
        evidence = symmetric_edges.groupBy("supplier_id").agg(first_edge)
        duplicates = groups.filter(F.col("supplier_id") != F.col("group_id")).join(
            evidence, "supplier_id"
        )
        merges = scope.result(duplicates.select("supplier_id", "group_id", "first.*"))
        return SupplierMatches(
            merges, scope.result(_find_shared_identifiers(identifiers, merges))
        )


def _links(contacts: DataFrame) -> DataFrame:
    """For each contact, link records with the same name to their lowest ID, and link those IDs across similar names."""
    min_ids = stage(
        contacts.groupBy("name", "shared").agg(F.min("supplier_id").alias("first"))
    )
    exact_matches = lookup(contacts, min_ids, ["name", "shared"]).select(
        "supplier_id", "first", F.lit(0), "shared"
    )
    similar_names = find_similar_names(contacts).filter(F.col("distance") > 0)
    fuzzy_matches = (
        lookup(min_ids.toDF("name_a", "shared", "a"), similar_names, "name_a", "inner")
        .join(min_ids.toDF("name_b", "shared", "b"), ["name_b", "shared"])
        .select("a", "b", F.col("distance").alias("name_distance"), "shared")
    )
    return fuzzy_matches.union(exact_matches).filter(F.col("a") != F.col("b"))


def _find_shared_identifiers(identifiers: DataFrame, merges: DataFrame) -> DataFrame:
    canonical_id = F.coalesce("group_id", "supplier_id").alias("supplier_id")
    resolved_identifiers = (
        identifiers.join(
            merges.select("supplier_id", "group_id"), "supplier_id", "left"
        )
        .select(canonical_id, "shared")
        .distinct()
    )
    min_ids = resolved_identifiers.groupBy("shared").agg(
        F.min("supplier_id").alias("matched_with")
    )
    pairs = lookup(
        resolved_identifiers, min_ids, "shared", hot=hot_keys(identifiers, "shared")[0]
    )
    return pairs.filter(F.col("supplier_id") != F.col("matched_with")).select(
        "supplier_id", "matched_with", "shared"
    )
