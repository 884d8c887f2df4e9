"""Constraint checks. Each returns one row per violation, so the result is empty for valid tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderloom.model import REF_WIDTH, Tables, TableSpec, column_widths
from orderloom.operators import HotKeys, hot_keys, lookup, missing_keys, union_of
from orderloom.session import run_concurrently


def is_missing(spec: TableSpec, name: str) -> Column:
    """Return whether a column is null or, for string columns, empty."""
    return (
        F.isnull(name) | (F.col(name) == "")
        if spec.types[name] == "string"
        else F.isnull(name)
    )


def is_complete(spec: TableSpec, columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are populated. The result is never null."""
    return reduce(and_, (~is_missing(spec, name) for name in columns))


def widths_and_limits(
    spec: TableSpec, limits: Mapping[str, int]
) -> dict[str, tuple[Column, int]]:
    """Map each table column in ``limits`` to its width (characters, or digits excluding the sign) and its limit."""
    return {
        name: (
            F.length(
                name
                if spec.types.get(name, "string") == "string"
                else F.abs(name).cast("string")
            ),
            limit,
        )
        for name, limit in limits.items()
        if name in spec.columns + spec.audit_columns
    }


def format_key(columns: Sequence[str]) -> Column:
    """Concatenate the key columns with ``|``, rendering nulls as empty strings."""
    return F.concat_ws(
        "|", *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns)
    )


def find_orphans(
    df: DataFrame, spec: TableSpec, parent_keys: DataFrame, hot_foreign_keys: HotKeys
) -> DataFrame:
    """Return the primary and foreign key of each row whose fully populated foreign key is not in ``parent_keys``."""
    foreign_key = parent_keys.columns
    children = df.filter(is_complete(spec, foreign_key)).select(
        *dict.fromkeys([*spec.key, *foreign_key])
    )
    return lookup(
        children,
        missing_keys(children, parent_keys, foreign_key),
        foreign_key,
        "left_semi",
        hot_foreign_keys,
    )


def check_not_null(tables: Tables) -> DataFrame:
    """Return one violation per null or empty value in a required column. Scans each table once."""

    def check_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        violated_rules = [
            F.when(is_missing(spec, name), f"not_null:{name}") for name in spec.required
        ]
        rule = F.explode(F.array_compact(F.array(*violated_rules)))
        return df.filter(~is_complete(spec, spec.required)).select(
            *_violation_columns(spec, rule)
        )

    return union_of(check_table(spec, df) for spec, df in tables.with_specs())


def check_widths(
    tables: Tables, ref_width: int = REF_WIDTH, limits: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one violation per string or amount that exceeds its limit, with its ``width``. Scans each table once.

    ``limits`` overrides declared widths by column name or adds new ones, e.g. for IDs or the audit user.
    """
    limits = column_widths(ref_width) | dict(limits or {})

    def check_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        invalid_widths = {
            name: F.when(width > limit, width)
            for name, (width, limit) in widths_and_limits(spec, limits).items()
        }
        rule_results = (
            F.struct(F.lit(f"width:{name}").alias("rule"), width.alias("width"))
            for name, width in invalid_widths.items()
        )
        return (
            df.filter(F.coalesce(*invalid_widths.values()).isNotNull())
            .select(*spec.key, F.inline(F.array(*rule_results)))
            .filter(F.isnotnull("width"))
            .select(*_violation_columns(spec, F.col("rule")), "width")
        )

    return union_of(check_table(spec, df) for spec, df in tables.with_specs())


def check_primary_keys(tables: Tables) -> DataFrame:
    """Return one violation per duplicate primary key, with its row count in ``n_rows``."""

    def check_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        key_counts = (
            df.filter(is_complete(spec, spec.key))
            .groupBy(*spec.key)
            .agg(F.count("*").alias("n_rows"))
        )
        return key_counts.filter(F.col("n_rows") > 1).select(
            *_violation_columns(spec, F.lit("primary_key")), "n_rows"
        )

    return union_of(check_table(spec, df) for spec, df in tables.with_specs())


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Return one violation per child row and ``missing_key``. Foreign keys with a null or empty part are skipped."""

    def check_foreign_key(
        spec: TableSpec, df: DataFrame, parent: TableSpec, hot_foreign_keys: HotKeys
    ) -> DataFrame:
        return find_orphans(
            df, spec, tables[parent].select(*parent.key), hot_foreign_keys
        ).select(
            *_violation_columns(spec, F.lit(f"foreign_key:{parent.name}")),
            format_key(parent.key).alias("missing_key"),
        )

    def check_table(spec: TableSpec, df: DataFrame) -> DataFrame:
        hot_keys_per_parent = hot_keys(df, *(parent.key for parent in spec.parents))
        return union_of(
            map(partial(check_foreign_key, spec, df), spec.parents, hot_keys_per_parent)
        )

    tasks = [
        partial(check_table, spec, df)
        for spec, df in tables.with_specs()
        if spec.parents
    ]
    return union_of(run_concurrently(tables.orders.sparkSession, tasks))


def count_violations(tables: Tables, ref_width: int = REF_WIDTH) -> dict[str, int]:
    """Run all four checks and return the violation count for each failing ``table:rule``."""

    def count_by_rule(check: Callable[[Tables], DataFrame]) -> list[Row]:
        return (
            check(tables)
            .groupBy(F.concat_ws(":", "table_name", "rule"))
            .count()
            .collect()
        )

    checks = (
        check_not_null,
        partial(check_widths, ref_width=ref_width),
        check_primary_keys,
        check_foreign_keys,
    )
    results = run_concurrently(
        tables.orders.sparkSession, [partial(count_by_rule, check) for check in checks]
    )
    return dict(sorted(row for rows in results for row in rows))


def _violation_columns(spec: TableSpec, rule: Column) -> tuple[Column, Column, Column]:
    return (
        F.lit(spec.name).alias("table_name"),
        rule.alias("rule"),
        format_key(spec.key).alias("row_key"),
    )
