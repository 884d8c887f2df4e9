"""Helpers for building small test inputs and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.model import TABLE_SPECS, Tables
from orderloom.statements import duckdb_sql


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or dicts, filling omitted columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows in the format accepted by :func:`create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order. Timestamps are in UTC."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


def sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and floats used only as tiebreakers."""

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is not None, 0 if isinstance(value, float | None) else value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(tuples(rows, *columns), key=sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL statement, ignoring row order."""
    assert_tables_equal(
        result_df.toArrow(),
        connect_duckdb(data_dir).sql(duckdb_sql(statement_name)).to_arrow_table(),
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match within floating-point tolerance, ignoring row order."""

    def normalize_schema(table: pa.Table) -> list[tuple]:
        return [
            (f.name, "timestamp" if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
        return left == right

    assert normalize_schema(actual) == normalize_schema(expected), (
        normalize_schema(actual),
        normalize_schema(expected),
    )
    for actual_row, expected_row in zip(
        sorted_tuples(actual), sorted_tuples(expected), strict=False
    ):
        assert all(map(values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def create_tables(spark: SparkSession, **rows: Iterable[Mapping | tuple]) -> Tables:
    """Create the four tables from rows keyed by table name. Omitted tables are empty."""
    return Tables(
        *(
            create_df(spark, spec.schema(), rows.get(spec.name, []))
            for spec in TABLE_SPECS
        )
    )


def collect_tables(tables: Tables) -> list[list[tuple]]:
    """Collect each of the four tables as a sorted list of tuples."""
    return [sorted_tuples(table) for table in tables.by_name().values()]


def read_text_lines(output_dir: str) -> list[str]:
    """Read the lines of a local text export, with part files in filename order."""
    part_files = sorted(Path(output_dir.removeprefix("file:")).glob("part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files).split("\n")[
        :-1
    ]


def get_query_plan(rows: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()
