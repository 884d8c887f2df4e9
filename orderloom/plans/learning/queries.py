"""Queries that run the models on the stored tables of a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.learning import anomalies, categories, clusters, predictions
from orderloom.sources.data_folder import stored_tables

CUTOFF = date(2017, 7, 1)


def predict_invoice_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the hold probability of each invoice dated July 2017 or later."""
    return predictions.predict_invoice_holds(stored_tables(spark, data_dir), CUTOFF)


def predict_invoice_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days from order to invoice for each line not invoiced before July 2017."""
    return predictions.predict_invoice_lag(stored_tables(spark, data_dir), CUTOFF)


def estimate_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount of each line ordered in July 2017 or later."""
    return predictions.estimate_line_amounts(stored_tables(spark, data_dir), CUTOFF)


def segment_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into five segments by order frequency, size and recency."""
    return clusters.segment_suppliers(stored_tables(spark, data_dir).orders)


def score_invoice_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoice rows by how anomalous they are for their supplier."""
    return anomalies.score_invoice_anomalies(stored_tables(spark, data_dir))


def discover_spend_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer categories from the line descriptions and aggregate spend by supplier and category."""
    tables = stored_tables(spark, data_dir)
    return categories.discover_spend_categories(tables.order_lines, tables.orders)
