"""Validate a draft (an unvalidated copy of the four tables) and diff it against the stored tables."""

from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.model import REF_WIDTH, TABLE_SPECS, Tables, TableSpec, column_widths
from orderloom.operators import compacted, hot_keys, lookup, union_of
from orderloom.plans.integrity.checks import is_complete, format_key, widths_and_limits
from orderloom.session import run_concurrently
from orderloom.sources.scratch import stage

PUBLISHED = "published"


class _Assessment(NamedTuple):
    rows: DataFrame
    published_keys: DataFrame


def assess_draft(draft: Tables, ref_width: int = REF_WIDTH) -> Tables:
    """Add ``outcome`` to every row: ``invalid``, ``duplicate``, ``orphan`` or ``published``.

    Parent tables are validated before their children, so a rejection cascades from a supplier to its
    orders and their lines.
    """
    assessed: dict[str, _Assessment] = {}
    while pending := [spec for spec in TABLE_SPECS if spec.name not in assessed]:
        ready = [
            spec
            for spec in pending
            if all(parent.name in assessed for parent in spec.parents)
        ]
        tasks = [
            partial(_assess_table, draft[spec], spec, assessed, ref_width)
            for spec in ready
        ]
        results = run_concurrently(draft.orders.sparkSession, tasks)
        assessed |= {
            spec.name: result for spec, result in zip(ready, results, strict=True)
        }
    return Tables(**{name: result.rows for name, result in assessed.items()})


def diff_loads(stored: Tables, draft: Tables) -> DataFrame:
    """Return each primary key that is ``added``, ``removed``, ``changed`` or in ``conflict`` in the draft.

    Audit columns and rows with an incomplete key are ignored.
    """
    return union_of(
        _diff_table(spec, df, draft[spec]) for spec, df in stored.with_specs()
    )


def _assess_table(
    rows: DataFrame, spec: TableSpec, assessed: dict[str, _Assessment], ref_width: int
) -> _Assessment:
    """Validate one table, checking its keys separately and joining only the failed keys back to the rows."""
    widths = widths_and_limits(spec, column_widths(ref_width))
    exceeds_width = reduce(or_, (width > limit for width, limit in widths.values()))
    is_invalid = ~is_complete(spec, spec.required) | exceeds_width.eqNullSafe(True)
    hot_primary_keys, *hot_keys_per_parent = hot_keys(
        rows, spec.key, *(parent.key for parent in spec.parents)
    )

    # Duplicate keys are rejected regardless of their foreign keys, so it does not matter which values max() picks.
    foreign_keys = (
        F.max(name).alias(name)
        for parent in spec.parents
        for name in parent.key
        if name not in spec.key
    )
    duplicate_reason = F.when(F.count("*") > 1, "duplicate").alias("fault")
    keys = (
        rows.filter(~is_invalid).groupBy(*spec.key).agg(duplicate_reason, *foreign_keys)
    )
    for parent, hot_foreign_keys in zip(spec.parents, hot_keys_per_parent, strict=True):
        parent_keys = assessed[parent.name].published_keys.withColumn(
            "found", F.lit(True)
        )
        orphan_reason = F.when(
            is_complete(spec, parent.key) & F.isnull("found"), "orphan"
        )
        keys = (
            lookup(keys, parent_keys, parent.key, hot=hot_foreign_keys)
            .withColumn("fault", F.coalesce("fault", orphan_reason))
            .drop("found")
        )
    key_results = stage(keys.select(*spec.key, "fault"))
    failed_keys = stage(compacted(key_results.filter(F.isnotnull("fault"))))

    outcome = (
        F.when(is_invalid, "invalid")
        .otherwise(F.coalesce("fault", F.lit(PUBLISHED)))
        .alias("outcome")
    )
    return _Assessment(
        lookup(rows, failed_keys, spec.key, hot=hot_primary_keys).select(
            *rows.columns, outcome
        ),
        key_results.filter(F.isnull("fault")).select(*spec.key),
    )


def _diff_table(spec: TableSpec, stored: DataFrame, draft: DataFrame) -> DataFrame:
    """Diff one table in a single aggregation. A key's draft rows conflict if their min and max differ."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.filter(is_complete(spec, spec.key)).select(
            *spec.key, F.struct(*spec.values).alias(alias)
        )

    versions = (
        pack_values(stored, "stored")
        .unionByName(pack_values(draft, "draft"), allowMissingColumns=True)
        .groupBy(*spec.key)
        .agg(
            F.min("stored").alias("old"),
            F.min("draft").alias("new"),
            F.max("draft").alias("rival"),
        )
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = F.concat_ws(
        ",", *(F.when(~old[name].eqNullSafe(new[name]), name) for name in spec.values)
    )
    change_type = (
        F.when(new != F.col("rival"), "conflict")
        .when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    return (
        versions.withColumn("change", change_type)
        .filter(F.isnotnull("change"))
        .select(
            F.lit(spec.name).alias("table_name"),
            format_key(spec.key).alias("row_key"),
            "change",
            F.when(F.col("change") == "changed", changed_columns).alias(
                "changed_columns"
            ),
        )
    )
