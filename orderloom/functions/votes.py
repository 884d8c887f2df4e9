"""Majority-vote aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_mode(value: Column | str, count_col: str, among: Column) -> Column:
    """Return the value with the highest ``count_col`` in a group, considering only rows that match ``among``.

    Expects pre-aggregated counts. Ties go to the lowest value, and the result is null if no row matches.
    """
    return F.min_by(value, F.when(among, F.struct(F.negate(count_col), value)))
