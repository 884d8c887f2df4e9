"""Item price comparison across suppliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import total
from orderloom.functions.text import normalize_text
from orderloom.operators import hot_keys, in_order, lookup, row_number
from orderloom.plans.billing.links import join_orders
from orderloom.sources.scratch import stage

# Matches descriptions such as "12 x premium laptop".
_QUANTITY_AND_ITEM_PATTERN = r"(?s)\A([0-9]{1,9}) x (.*)\z"


def compare_supplier_prices(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the unit price paid, benchmark price and potential savings per item and supplier.

    The benchmark (``going_price``) is the lower median of the suppliers' unit prices. Only lines with a
    positive amount and a quantity in the description are included; case and surrounding spaces are ignored.
    """
    quantity, item = (
        F.regexp_extract(
            normalize_text("line_description"), _QUANTITY_AND_ITEM_PATTERN, group
        )
        for group in (1, 2)
    )
    lines = order_lines.filter(F.col("line_amount") > 0).select(
        "order_ref",
        "line_amount",
        quantity.try_cast("bigint").alias("quantity"),
        item.alias("item"),
    )
    supplier_prices = stage(
        join_orders(
            lines.filter(F.col("quantity") > 0),
            orders,
            "supplier_id",
            hot=hot_keys(order_lines, "order_ref")[0],
        )
        .groupBy("item", "supplier_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("quantity").alias("quantity"),
            total("line_amount").alias("spend"),
        )
        .withColumn("unit_price", F.col("spend").cast("double") / F.col("quantity"))
    )
    (hot_item_keys,) = hot_keys(supplier_prices, "item")
    ranked_prices = in_order(
        supplier_prices,
        per=["item"],
        by=["unit_price", "supplier_id"],
        hot=hot_item_keys,
        rank=row_number(),
    )
    median_ranks = supplier_prices.groupBy("item").agg(
        F.count("*").alias("n_suppliers"), F.ceil(F.count("*") / 2).alias("rank")
    )
    median_prices = median_ranks.join(ranked_prices, ["item", "rank"]).select(
        "item", "n_suppliers", F.col("unit_price").alias("going_price")
    )
    unit_saving = F.greatest(F.col("unit_price") - F.col("going_price"), F.lit(0.0))
    return lookup(
        supplier_prices, median_prices, "item", "inner", hot_item_keys
    ).withColumn("saving", F.col("quantity") * unit_saving)
