"""Models that train on data before a cutoff date and score data from that date onward."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.model import INVOICES, Tables
from orderloom.operators import hot_keys, lookup
from orderloom.plans.billing.links import find_line_hot_keys, join_invoices, join_orders
from orderloom.plans.learning.features import (
    enrich_invoices,
    is_before,
    parse_item,
    parse_quantity,
)
from orderloom.sources.scratch import stage

# Smoothing weights: the pseudo-count at which a group's own data weighs as much as the global prior.
_HOLD_PRIOR_WEIGHT = 3.0
_LAG_PRIOR_WEIGHT = 1.5
_PRICE_PRIOR_WEIGHTS = {"noun": 0.3, "item": 0.3, "supplier_id": 2.0}


def predict_invoice_holds(tables: Tables, cutoff: date) -> DataFrame:
    """Return the predicted hold probability and actual label of each invoice dated on or after ``cutoff``.

    A logistic regression scores the invoice's size and how it compares with its order line. The odds are
    then scaled by the supplier's smoothed ratio of observed to expected holds in the training data.
    """
    billed_amount = F.abs("inv_amount")
    ordered_amount = F.abs("line_amount")
    features = {
        "size": F.round(F.log1p(F.coalesce(billed_amount, ordered_amount)), 1),
        "over_line": billed_amount > ordered_amount,
        "under_line": billed_amount < ordered_amount,
        "credit": F.col("inv_amount") < 0,
        "without_order": F.isnull("supplier_id"),
    }
    invoices = stage(
        enrich_invoices(tables)
        .filter(F.isnotnull("inv_date"))
        .select(
            *INVOICES.key,
            "supplier_id",
            is_before("inv_date", cutoff).alias("past"),
            F.isnotnull("inv_hold_reason").alias("held"),
            *(
                F.zeroifnull(value.cast("double")).alias(name)
                for name, value in features.items()
            ),
        )
    )
    log_odds = _fit_log_odds(invoices.filter("past"), list(features), "held")
    hold_ratio = (F.count_if("held") + _HOLD_PRIOR_WEIGHT) / (
        F.sum(_sigmoid(log_odds)) + _HOLD_PRIOR_WEIGHT
    )
    supplier_effects = (
        invoices.filter("past")
        .groupBy("supplier_id")
        .agg(F.log(hold_ratio).alias("effect"))
    )
    probability = F.round(_sigmoid(log_odds + F.zeroifnull("effect")), 6)
    return lookup(
        invoices.filter(~F.col("past")), supplier_effects, "supplier_id"
    ).select("inv_reference", "inv_seq", "held", probability.alias("hold_probability"))


def predict_invoice_lag(tables: Tables, cutoff: date) -> DataFrame:
    """Predict the days from order to invoice for each line that was not invoiced before ``cutoff``.

    The estimate is the supplier's median lag, shrunk towards the global median for suppliers with few
    invoices. For a line already open at the cutoff, it is at least the days elapsed plus half that lag.
    """
    lines = tables.order_lines.select("order_ref", "ord_line_seq", *INVOICES.key)
    hot_orders, hot_invoices = find_line_hot_keys(lines)
    dated_orders = tables.orders.filter(F.isnotnull("order_date"))
    lines = join_orders(
        lines, dated_orders, "supplier_id", "order_date", hot=hot_orders
    )
    lines = stage(
        join_invoices(lines, tables.invoices, "inv_date", hot=hot_invoices).select(
            "order_ref",
            "ord_line_seq",
            "supplier_id",
            F.datediff(F.lit(cutoff.isoformat()).cast("date"), "order_date").alias(
                "days_waited"
            ),
            F.datediff("inv_date", "order_date").alias("lag_days"),
            is_before("inv_date", cutoff).alias("past"),
        )
    )
    # Spark's exact median keeps a count per distinct value, which here is at most one per day.
    train_lines = lines.filter("past")
    supplier_lags = train_lines.groupBy("supplier_id").agg(
        F.median("lag_days").alias("own"), F.count("*").alias("n_lags")
    )
    global_median = F.zeroifnull(train_lines.agg(F.median("lag_days")).scalar())

    n_lags = F.zeroifnull("n_lags")
    days_waited = F.col("days_waited")
    smoothed_lag = F.col("usual")
    predicted = F.greatest(
        smoothed_lag,
        F.when(days_waited > 0, days_waited + F.greatest(smoothed_lag / 2, F.lit(0))),
    )
    return (
        lookup(lines.filter(~F.col("past")), supplier_lags, "supplier_id")
        .withColumn(
            "usual",
            (F.zeroifnull("own") * n_lags + global_median * _LAG_PRIOR_WEIGHT)
            / (n_lags + _LAG_PRIOR_WEIGHT),
        )
        .select(
            "order_ref", "ord_line_seq", "lag_days", predicted.alias("predicted_days")
        )
    )


def estimate_line_amounts(tables: Tables, cutoff: date) -> DataFrame:
    """Estimate the amount of each line ordered on or after ``cutoff`` from its description and supplier.

    The log unit price is modeled as an intercept plus effects for the description's last word, the full
    item and the supplier. Each effect is fitted to the residuals of the previous ones, so an unseen
    item falls back to the effect of its last word and an unseen supplier to the average.
    """
    lines = tables.order_lines.filter(F.col("line_amount") > 0).select(
        "order_ref",
        "ord_line_seq",
        "line_amount",
        parse_quantity("line_description").alias("quantity"),
        parse_item("line_description").alias("item"),
    )
    lines = stage(
        join_orders(
            lines,
            tables.orders.filter(F.isnotnull("order_date")),
            "supplier_id",
            "order_date",
        )
    )
    lines = lines.withColumn("noun", F.substring_index("item", " ", -1))
    is_train = is_before("order_date", cutoff)

    # Train on one aggregated row per item and supplier; "unexplained" sums the group's log unit prices.
    price_stats = stage(
        lines.filter(is_train)
        .groupBy(*_PRICE_PRIOR_WEIGHTS)
        .agg(
            F.count("*").alias("n"),
            F.sum(F.log("line_amount") - F.log("quantity")).alias("unexplained"),
        )
    )
    intercept = price_stats.agg(
        F.zeroifnull(F.sum("unexplained") / F.sum("n"))
    ).first()[0]
    log_price = F.lit(intercept)
    scored = lines.filter(~is_train)
    for (key, prior_weight), hot in zip(
        _PRICE_PRIOR_WEIGHTS.items(),
        hot_keys(lines, *_PRICE_PRIOR_WEIGHTS),
        strict=True,
    ):
        effect = F.sum(F.col("unexplained") - F.col("n") * log_price) / (
            F.sum("n") + prior_weight
        )
        effects = stage(price_stats.groupBy(key).agg(effect.alias(f"{key}_effect")))
        price_stats = lookup(price_stats, effects, key, hot=hot)
        scored = lookup(scored, effects, key, hot=hot)
        log_price = log_price + F.zeroifnull(f"{key}_effect")

    expected_amount = F.greatest(
        F.round(F.exp(log_price) * F.col("quantity"), 2), F.lit(0.01)
    )
    return scored.select(
        "order_ref",
        "ord_line_seq",
        "line_amount",
        expected_amount.alias("expected_amount"),
    )


def _fit_log_odds(
    train_df: DataFrame, feature_cols: list[str], label_col: str
) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression.

    The features have low cardinality, so the rows are aggregated once and the solver iterates
    over the weighted counts instead of the full table.
    """
    counts = stage(train_df.groupBy(*feature_cols, label_col).count())
    n_positive, n_rows = (
        counts.agg(F.sum(F.when(F.col(label_col), F.col("count"))), F.sum("count"))
        .fillna(0)
        .first()
    )
    if n_positive in (0, n_rows):
        return F.lit(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    feature_vector = array_to_vector(F.array(*feature_cols))
    examples = counts.select(
        feature_vector.alias("features"), F.col(label_col).cast("double"), "count"
    )
    model = LogisticRegression(
        labelCol=label_col, weightCol="count", regParam=1 / n_rows, tol=1e-8
    ).fit(examples)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
