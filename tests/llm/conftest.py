"""Spark session fixture for the corpus tests."""

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="package")
def session(spark: SparkSession) -> SparkSession:
    """Create an isolated session so that config set by the operators does not leak into other tests."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "2")
    return isolated_session
