"""Feed cleansing and profiling queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import empty_as_null
from orderloom.model import FEED_AMOUNT_COLUMNS, FEED_COLUMNS, FEED_DATE_COLUMNS
from orderloom.plans.feed import cleansing, jobs, profiling, suppliers
from orderloom.sources.data_folder import extract_lines, order_feed
from orderloom.sources.feed import parse_extract
from orderloom.sources.scratch import create_scratch_folder


def read_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw extract and return its parsed lines. Malformed lines are flagged and have null feed columns."""
    staged = jobs.stage_extract(
        parse_extract(extract_lines(spark, data_dir)),
        create_scratch_folder(spark, "extract"),
    )
    records = staged.records.select(
        F.col("src_row").alias("line_no"),
        "file_name",
        F.lit(True).alias("well_formed"),
        *FEED_COLUMNS,
    )
    malformed = staged.malformed.select(
        "line_no", "file_name", F.lit(False).alias("well_formed")
    )
    return records.unionByName(malformed, allowMissingColumns=True)


def classify_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed row as a header, a line or an invoiced line."""
    return cleansing.classify_feed(order_feed(spark, data_dir)).select(
        "src_row", empty_as_null("order_ref").alias("order_ref"), "row_kind"
    )


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's three amounts into whole units, flagging invalid values."""
    columns = (
        column for name in FEED_AMOUNT_COLUMNS for column in (name, f"{name}_invalid")
    )
    return cleansing.clean_amounts(order_feed(spark, data_dir)).select(
        "src_row", *columns
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's order date and invoice date."""
    return cleansing.clean_dates(order_feed(spark, data_dir)).select(
        "src_row", *FEED_DATE_COLUMNS
    )


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each feed row's supplier phone numbers."""
    return cleansing.clean_phones(order_feed(spark, data_dir)).select(
        "src_row", "contact_number"
    )


def split_order_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parent order, order number and line ID from each feed row's order reference."""
    return cleansing.split_order_refs(order_feed(spark, data_dir)).select(
        "src_row", "parent_ref", "order_no", "line_id", "line_id_invalid"
    )


def split_invoice_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the base reference, referenced order and payment number from each invoice reference in the feed."""
    invoiced = order_feed(spark, data_dir).filter(F.col("invoice_reference") != "")
    return cleansing.split_invoice_refs(invoiced).select(
        "src_row",
        "inv_reference",
        "inv_order_ref",
        "inv_ref_pay",
        "inv_ref_pay_invalid",
    )


def dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated feed and return the occurrence count of each distinct row."""
    deduplicated = jobs.write_deduplicated_feed(
        order_feed(spark, data_dir), create_scratch_folder(spark, "feed")
    )
    return deduplicated.select(
        "src_row",
        "last_src_row",
        empty_as_null("order_ref").alias("order_ref"),
        "n_copies",
    )


def repair_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed with corrected supplier details and order references, and return the corrections."""
    return jobs.write_repaired_feed(
        order_feed(spark, data_dir), create_scratch_folder(spark, "feed")
    ).corrections


def profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column, separately for headers and lines."""
    return profiling.profile_feed(order_feed(spark, data_dir))


def supplier_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each supplier's feed rows with typos or unparseable values."""
    return profiling.supplier_feed_quality(order_feed(spark, data_dir))


def approx_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices, orders and suppliers on the feed's invoiced lines per period."""
    return profiling.approx_distinct_invoices(order_feed(spark, data_dir))


def frequent_line_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that appear on at least 0.2% of the feed lines with a description."""
    return profiling.frequent_line_descriptions(order_feed(spark, data_dir))


def supplier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier names whose conflicting details prevent their orders from loading."""
    return suppliers.supplier_conflicts(order_feed(spark, data_dir))


def supplier_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per supplier by majority vote across its variants in the feed."""
    return suppliers.supplier_golden_records(order_feed(spark, data_dir))
