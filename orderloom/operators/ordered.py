"""Skew-aware row numbers, running sums, lag/lead and ordered string aggregation.

A Spark window processes each group in a single task. That does not scale to a global ordering, or to
an order or invoice that holds a third of all lines. :func:`in_order` range-partitions such groups into
slices at sampled sort keys, evaluates the window within each slice, and then corrects the results using
one-row summaries of the other slices. The rows are shuffled once, as with a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderloom.operators.lookup import HotKeys, hot_keys
from orderloom.session import get_shuffle_partitions

# Caps the size of the sample, the slice boundaries and the broadcast summaries, regardless of data volume.
MAX_SLICES = 16_384
_ROWS_PER_SLICE = 1_000_000
_SAMPLES_PER_SLICE = 12

# Slice boundaries are embedded in the plan as JSON, whose default timestamp format drops microseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class SlicedWindowFunction(NamedTuple):
    """A window function decomposed so that it can be computed per slice.

    ``within_slice`` evaluates the function over one slice. ``summary`` aggregates a slice, given its
    sort key. ``from_other_slices`` is a window over those summaries that computes each slice's
    correction, and ``combine`` applies that correction to the slice-local result.
    """

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    from_other_slices: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> SlicedWindowFunction:
    """Number the rows of each group consecutively from 1, as a bigint."""
    return SlicedWindowFunction(
        F.row_number().over, lambda _: F.count("*"), _sum_preceding_slices, _add_offset
    )


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Sum ``value`` up to and including the current row, treating nulls as 0."""
    sum_expr = F.sum(F.coalesce(value, F.lit(0)))
    return SlicedWindowFunction(
        lambda window: sum_expr.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        lambda _: sum_expr,
        _sum_preceding_slices,
        _add_offset,
    )


def previous(*columns: str) -> SlicedWindowFunction:
    """Get a struct of ``columns`` from the previous row (lag), or null for the first row of a group."""
    return _build_shift_function(columns, F.lag, F.max_by)


def following(*columns: str) -> SlicedWindowFunction:
    """Get a struct of ``columns`` from the next row (lead), or null for the last row of a group."""
    return _build_shift_function(columns, F.lead, F.min_by)


def in_order(
    rows: DataFrame,
    *,
    by: Sequence[Column | str],
    per: Sequence[str] = (),
    hot: HotKeys | None = None,
    stored: DataFrame | None = None,
    **functions: SlicedWindowFunction,
) -> DataFrame:
    """Add a column for each of the window ``functions``, partitioned by ``per`` and ordered by ``by``.

    ``by`` sorts ascending with nulls first and must not produce ties; negate a number to sort it
    descending. Without ``per``, the whole table is one group.

    If no group is ``hot`` (detected by sampling ``per`` by default), this uses a regular window.
    Otherwise the sort keys are scanned twice more, for the slice boundaries and the summaries. They are
    read from ``rows``, or from a materialized copy passed as ``stored`` if ``rows`` is costly to recompute.
    """
    stored = rows if stored is None else stored
    boundaries = _sample_slice_boundaries(stored, per, by, hot)
    if not boundaries:
        window = Window.partitionBy(*per).orderBy(*by)
        return rows.withColumns(
            {
                name: f.combine(f.within_slice(window), F.lit(None))
                for name, f in functions.items()
            }
        )

    # Summarize only the groups that were split, which gives at most two rows per boundary.
    summaries_df = (
        _assign_slices(stored, per, by, boundaries)
        .filter(
            F.xxhash64("_key.group").isin(
                *{boundary.group_hash for boundary in boundaries}
            )
        )
        .groupBy(F.col("_key.group").alias("_group"), "_slice")
        .agg(*(f.summary(F.col("_key")).alias(name) for name, f in functions.items()))
    )
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    corrections_df = summaries_df.select(
        "_group",
        "_slice",
        F.struct(
            *(
                f.from_other_slices(name, summary_window).alias(name)
                for name, f in functions.items()
            )
        ).alias("_rest"),
    )

    slice_window = Window.partitionBy(*per, "_slice").orderBy(*by)
    return (
        _assign_slices(rows, per, by, boundaries)
        .drop("_key")
        .withColumns(
            {name: f.within_slice(slice_window) for name, f in functions.items()}
        )
        .withColumn("_group", _group_key(per))
        .join(F.broadcast(corrections_df), ["_group", "_slice"], "left")
        .select(
            *rows.columns,
            *(
                f.combine(F.col(name), F.col("_rest")[name]).alias(name)
                for name, f in functions.items()
            ),
        )
    )


def concatenate_sorted(
    rows: DataFrame,
    text_column: str,
    *,
    per: Sequence[str],
    separator: str,
    by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Concatenate the sorted non-null values of ``text_column``, returning one row ``per`` group.

    Values are ordered by the ``by`` columns and then by the text itself. Oversized groups are sorted and
    concatenated per slice, so the final task only merges the partial results. As with
    :func:`in_order`, ``rows`` should be stored or staged unless no group is ``hot``.
    """
    rows = rows.filter(F.isnotnull(text_column))
    by = [*by, text_column]
    boundaries = _sample_slice_boundaries(rows, per, by, hot)
    slice_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*by)))[text_column], separator
    )
    partials_df = (
        _assign_slices(rows, per, by, boundaries)
        .groupBy(*per, "_slice")
        .agg(slice_text.alias(text_column))
    )
    if not boundaries:
        return partials_df.drop("_slice")
    sorted_partials = F.sort_array(F.collect_list(F.struct("_slice", text_column)))[
        text_column
    ]
    return partials_df.groupBy(*per).agg(
        F.array_join(sorted_partials, separator).alias(text_column)
    )


def _with_sort_key(
    rows: DataFrame, per: Sequence[str], by: Sequence[Column | str]
) -> DataFrame:
    return rows.withColumn(
        "_key", F.struct(_group_key(per).alias("group"), _struct(by).alias("place"))
    )


def _assign_slices(
    rows: DataFrame,
    per: Sequence[str],
    by: Sequence[Column | str],
    boundaries: list[Row],
) -> DataFrame:
    """Add the sort key (``_key``) and slice number (``_slice``) columns."""
    return _with_slice_number(
        _with_sort_key(rows, per, by), [boundary.key for boundary in boundaries]
    )


def _sample_slice_boundaries(
    rows: DataFrame, per: Sequence[str], by: Sequence[Column | str], hot: HotKeys | None
) -> list[Row]:
    """Sample evenly spaced sort keys from groups larger than one slice, returned in order as JSON."""
    if per:
        hot = hot or hot_keys(rows, per)[0]
        n_rows = hot.n_rows if hot.salts else 0
    else:
        n_rows = rows.count()
    if n_rows == 0:
        return []
    keys_df = _with_sort_key(rows, per, by).select("_key")
    n_slices = min(
        MAX_SLICES,
        max(
            4 * get_shuffle_partitions(keys_df.sparkSession), n_rows // _ROWS_PER_SLICE
        ),
    )
    sample_df = (
        keys_df.sample(min(1.0, n_slices * _SAMPLES_PER_SLICE / n_rows), seed=0)
        .agg(F.sort_array(F.collect_list("_key")).alias("keys"))
        .select(
            F.ceil(F.size("keys") / n_slices).alias("step"),
            F.posexplode("keys").alias("rank", "key"),
        )
    )
    candidates = (
        sample_df.filter(F.col("rank") % F.col("step") == 0)
        .select(
            F.xxhash64("key.group").alias("group_hash"),
            F.to_json("key", _LOSSLESS_JSON_OPTIONS).alias("key"),
        )
        .collect()
    )
    return [
        current
        for prev, current in pairwise(candidates)
        if current.group_hash == prev.group_hash
    ]


def _with_slice_number(keyed_df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add ``_slice``, the number of ``boundaries`` at or below the row's key, using binary search.

    Each step is a separate projection, because Spark's codegen cannot compile a loop inside an expression.
    """
    keys_type = ArrayType(keyed_df.schema["_key"].dataType)
    node_idx = F.col("_slice")
    sliced_df = keyed_df.withColumn("_slice", F.lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        stride = 1 << level
        pivots = F.from_json(
            F.lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"),
            keys_type,
            _LOSSLESS_JSON_OPTIONS,
        )
        sliced_df = sliced_df.withColumn(
            "_slice",
            node_idx * 2
            + F.when(F.col("_key") >= F.get(pivots, node_idx), 1).otherwise(0),
        )
    return sliced_df


def _group_key(per: Sequence[str]) -> Column:
    return _struct(per or [F.lit(0)])


def _struct(columns: Sequence[Column | str]) -> Column:
    fields = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return F.struct(*(field.alias(f"f{index}") for index, field in enumerate(fields)))


def _sum_preceding_slices(summary: str, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(Window.unboundedPreceding, -1))


def _add_offset(local: Column, earlier: Column) -> Column:
    return local + F.coalesce(earlier, F.lit(0).cast("bigint"))


def _build_shift_function(
    columns: Sequence[str], shift_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    value = F.struct(*columns)
    return SlicedWindowFunction(
        shift_fn(value).over,
        lambda key: boundary_agg(value, key),
        lambda summary, slices: shift_fn(summary).over(slices),
        F.coalesce,
    )
