"""Registry of built-in queries by name. Each takes a session and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.billing import queries as billing
from orderloom.plans.feed import queries as feed
from orderloom.plans.integrity import queries as integrity
from orderloom.plans.learning import queries as learning
from orderloom.plans.matching import queries as matching
from orderloom.plans.merge import queries as merge
from orderloom.plans.migration import queries as migration
from orderloom.plans.reports import queries as reports
from orderloom.plans.spend import queries as spend
from orderloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        migration,
        reports,
        feed,
        integrity,
        merge,
        billing,
        spend,
        matching,
        learning,
        streaming,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
