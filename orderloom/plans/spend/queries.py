"""Spend analysis queries over the stored tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.spend import periods, prices, suppliers
from orderloom.sources.data_folder import stored_tables


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order totals per supplier by month, quarter and year, with subtotals across all suppliers."""
    return periods.spend_rollup(stored_tables(spark, data_dir).orders)


def supplier_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's monthly spend, including months without orders."""
    return periods.supplier_monthly_trend(stored_tables(spark, data_dir).orders)


def forecast_supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each supplier's spend for the next three months using a linear trend."""
    return periods.forecast_supplier_spend(stored_tables(spark, data_dir).orders)


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order total percentiles per year and overall."""
    return periods.approx_order_total_quantiles(stored_tables(spark, data_dir).orders)


def supplier_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by spend and assign each an ABC class."""
    return suppliers.supplier_spend_concentration(stored_tables(spark, data_dir).orders)


def approval_limit_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders to one supplier within three days that are each below 10,000 but total at least 10,000."""
    return suppliers.approval_limit_splits(
        stored_tables(spark, data_dir).orders, limit=10_000
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's order volume, counts of orders needing action, invoice hold rate and invoicing lag."""
    return suppliers.supplier_scorecard(stored_tables(spark, data_dir))


def compare_supplier_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supplier's unit price with the item's median price and calculate potential savings."""
    tables = stored_tables(spark, data_dir)
    return prices.compare_supplier_prices(tables.order_lines, tables.orders)
