"""Feature engineering helpers shared by several models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import empty_as_null, unicode_lower
from orderloom.model import INVOICES, Tables
from orderloom.operators import hot_keys
from orderloom.plans.billing.links import join_orders

# Matches a quantity prefix, e.g. the "25 x " in "25 x basic copy paper".
_QUANTITY_PATTERN = r"^ *([1-9][0-9]{0,8}) *[xX×] +"


def parse_quantity(description_col: str) -> Column:
    """Extract the quantity from a line description, defaulting to 1."""
    return F.coalesce(
        empty_as_null(F.regexp_extract(description_col, _QUANTITY_PATTERN, 1)).cast(
            "int"
        ),
        F.lit(1),
    )


def parse_item(description_col: str) -> Column:
    """Strip the quantity from a line description, lowercase it and normalize whitespace. Null becomes empty."""
    normalized = F.regexp_replace(
        unicode_lower(F.regexp_replace(description_col, _QUANTITY_PATTERN, "")),
        r"\s+",
        " ",
    )
    return F.coalesce(F.trim(normalized), F.lit(""))


def is_before(date_col: str, cutoff: date) -> Column:
    """Return whether ``date_col`` is non-null and earlier than ``cutoff``. The result is never null."""
    return F.isnotnull(date_col) & (F.col(date_col) < cutoff.isoformat())


def enrich_invoices(tables: Tables) -> DataFrame:
    """Left join each invoice row to the first line that references it and to that line's order, without fan-out."""
    first_line = F.min_by(
        F.struct("order_ref", "line_amount"), F.struct("order_ref", "ord_line_seq")
    )
    lines = (
        tables.order_lines.groupBy(*INVOICES.key)
        .agg(first_line.alias("line"))
        .select(*INVOICES.key, "line.*")
    )
    (hot_orders,) = hot_keys(tables.order_lines, "order_ref")
    lines_with_orders = join_orders(
        lines, tables.orders, "supplier_id", "order_date", how="left", hot=hot_orders
    )
    return tables.invoices.join(lines_with_orders, list(INVOICES.key), "left")
