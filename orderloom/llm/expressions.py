"""Helpers for building complex column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, and once per array element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
