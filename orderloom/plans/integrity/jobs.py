"""Full-refresh jobs that overwrite the four stored tables with a prebuilt set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.model import REF_WIDTH, TABLE_SPECS, LoadStamp, Tables, TableSpec
from orderloom.operators import compacted, no_rows, union_of
from orderloom.plans.integrity.drafts import PUBLISHED, assess_draft
from orderloom.sources.store import Release, Store


def import_tables(tables: Tables, target_dir: str) -> Release:
    """Copy externally loaded tables into ``target_dir`` unchanged, including audit columns."""
    return Store(tables.orders.sparkSession, target_dir).publish(tables.by_name())


def clear_tables(spark: SparkSession, target_dir: str) -> Release:
    """Replace the four tables in ``target_dir`` with empty ones, e.g. to build them from incremental updates only."""
    return Store(spark, target_dir).publish(
        {spec.name: no_rows(spark, spec.schema()) for spec in TABLE_SPECS}
    )


def refresh_tables(
    draft: Tables, target_dir: str, stamp: LoadStamp, ref_width: int = REF_WIDTH
) -> Release:
    """Overwrite the tables in ``target_dir`` with the rows of ``draft`` that pass every constraint.

    Rejected rows are written to ``<table>_quarantine`` with their ``outcome``. All four tables are
    validated before any is written, and all are published together.
    """
    is_valid = F.col("outcome") == PUBLISHED
    datasets = {}
    for spec, df in assess_draft(draft, ref_width).with_specs():
        valid_rows = df.filter(is_valid).select(
            *(F.col(name).cast(dtype) for name, dtype in spec.types.items())
        )
        datasets[spec.name] = stamp.apply(valid_rows, spec)
        datasets[f"{spec.name}_quarantine"] = compacted(df.filter(~is_valid))
    return Store(draft.orders.sparkSession, target_dir).publish(datasets)


def summarize_refresh_outcomes(release: Release) -> DataFrame:
    """Return row counts and amount totals per table and outcome, read back from a refresh's output."""
    outcomes = (
        df.select(
            F.lit(spec.name).alias("table_name"),
            "outcome",
            _amount_column(spec).alias("amount"),
        )
        for spec, table in release.tables().with_specs()
        for df in (
            table.withColumn("outcome", F.lit(PUBLISHED)),
            release.read(f"{spec.name}_quarantine"),
        )
    )
    return (
        union_of(outcomes)
        .groupBy("table_name", "outcome")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("amount").cast("decimal(38,0)").alias("amount_total"),
        )
    )


def table_totals(tables: Tables) -> DataFrame:
    """Return control totals: each table's ``n_rows`` and the sum of its amount column."""
    return union_of(
        df.agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.sum(_amount_column(spec)).alias("amount_total"),
        )
        for spec, df in tables.with_specs()
    )


def _amount_column(spec: TableSpec) -> Column:
    return F.col(spec.amount) if spec.amount else F.lit(None).cast("decimal(10,0)")
