"""General-purpose DataFrame operators that handle data skew."""

from orderloom.operators.components import connected_components
from orderloom.operators.key_filter import KeyFilter
from orderloom.operators.lookup import (
    NO_HOT_KEYS,
    HotKeys,
    hot_keys,
    lookup,
    missing_keys,
)
from orderloom.operators.ordered import (
    concatenate_sorted,
    following,
    in_order,
    previous,
    row_number,
    running_sum,
)
from orderloom.operators.rows import compacted, latest_per_key, no_rows, union_of
from orderloom.operators.sizes import spread_if_small

__all__ = [
    "NO_HOT_KEYS",
    "HotKeys",
    "KeyFilter",
    "compacted",
    "concatenate_sorted",
    "connected_components",
    "following",
    "hot_keys",
    "in_order",
    "latest_per_key",
    "lookup",
    "missing_keys",
    "no_rows",
    "previous",
    "row_number",
    "running_sum",
    "spread_if_small",
    "union_of",
]
