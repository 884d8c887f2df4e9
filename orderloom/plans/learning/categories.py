"""Discover spend categories by label propagation on the bipartite supplier-item graph.

Items such as "laptop" and "monitor" share no words but do share suppliers. Labels propagate between
suppliers and items until each densely connected cluster has a single label (Raghavan, Albert and Kumara,
2007). The number of clusters and items is not fixed, and no pairwise item comparison is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.amounts import sum_or_zero
from orderloom.functions.votes import weighted_mode
from orderloom.operators import HotKeys, connected_components, hot_keys, lookup
from orderloom.plans.billing.links import join_orders
from orderloom.plans.learning.features import parse_item
from orderloom.sources.scratch import intermediates, stage

GENERAL = "(general)"
UNDESCRIBED = "(undescribed)"

# Items with fewer suppliers are treated as notes or one-offs. They can join a category but cannot seed or name one.
MIN_SELLERS = 3

_CLUSTER_MERGE_THRESHOLD = 0.15


def item_purchases(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate line count and spend by ``item`` and ``supplier_id``. Lines without an order have a null supplier."""
    lines = order_lines.select(
        "order_ref", "line_amount", parse_item("line_description").alias("item")
    )
    return (
        join_orders(lines, orders, "supplier_id", how="left")
        .groupBy("item", "supplier_id")
        .agg(F.count("*").alias("n_lines"), sum_or_zero("line_amount").alias("spend"))
    )


def categorize_items(purchases: DataFrame, min_sellers: int = MIN_SELLERS) -> DataFrame:
    """Assign each ``item`` in staged :func:`item_purchases` to a ``category``, named after its most ordered item.

    An item is assigned to the cluster containing most of its suppliers. Items with no majority cluster, such as
    delivery charges, are ``(general)``, as are clusters in which no item has at least ``min_sellers`` suppliers.
    """
    is_seed_item = (F.col("n_sellers") >= min_sellers) & (F.col("item") != "")
    with intermediates() as scope:
        hot_items, hot_suppliers = hot_keys(purchases, "item", "supplier_id")
        edges = purchases.filter(F.isnotnull("supplier_id")).select(
            "item", "supplier_id", "n_lines"
        )
        seed_items = (
            edges.groupBy("item")
            .agg(F.count("*").alias("n_sellers"))
            .filter(is_seed_item)
        )
        clusters = _cluster_suppliers(
            stage(lookup(edges, seed_items, "item", "inner", hot_items)),
            hot_items,
            hot_suppliers,
        )

        is_assignable = (F.col("purity") > 0.5) & (F.col("item") != "")
        items = stage(
            _assign_item_clusters(purchases, clusters, hot_suppliers).withColumn(
                "trade", F.when(is_assignable, F.col("trade"))
            )
        )
        cluster_names = items.groupBy("trade").agg(
            weighted_mode("item", "n_lines", among=is_seed_item).alias("name")
        )
        category = F.coalesce(
            "name", F.when(F.col("item") == "", UNDESCRIBED).otherwise(GENERAL)
        )
        return scope.result(
            lookup(items, cluster_names, "trade").select(
                "item", category.alias("category")
            )
        )


def discover_spend_categories(
    order_lines: DataFrame, orders: DataFrame, min_sellers: int = MIN_SELLERS
) -> DataFrame:
    """Aggregate items, lines and spend by discovered category and supplier. Each line is counted exactly once."""
    purchases = stage(item_purchases(order_lines, orders))
    return (
        lookup(purchases, categorize_items(purchases, min_sellers), "item")
        .groupBy("category", "supplier_id")
        .agg(
            F.count("*").alias("n_items"),
            F.sum("n_lines").alias("n_lines"),
            sum_or_zero("spend").alias("spend"),
            weighted_mode("item", "n_lines", among=F.col("item") != "").alias(
                "top_item"
            ),
        )
    )


def _cluster_suppliers(
    edges: DataFrame, hot_items: HotKeys, hot_suppliers: HotKeys
) -> DataFrame:
    """Assign each supplier a cluster label (``trade``), propagating labels until the cluster count is stable.

    A supplier's initial label is its most distinctive item. Item votes are weighted by squared purity,
    so items sold across all clusters do not merge them.
    """
    label_scores = edges.select(
        "supplier_id",
        F.col("item").alias("trade"),
        (F.col("n_lines") / F.sqrt("n_sellers")).alias("votes"),
    )
    prev_n_clusters = None
    while (
        n_clusters := _select_majority_cluster(label_scores)
        .select("trade")
        .distinct()
        .count()
    ) != prev_n_clusters:
        vote_weight = F.col("purity") ** 2 * F.log1p(
            F.col("n_sellers") * F.col("purity")
        )
        items = _assign_item_clusters(
            edges, _select_majority_cluster(label_scores), hot_suppliers
        )
        # Cast to decimal so the sum is deterministic regardless of row order.
        item_votes = items.select(
            "item", "trade", vote_weight.cast("decimal(18,9)").alias("vote")
        )
        grouped_votes = lookup(edges, item_votes, "item", "inner", hot_items).groupBy(
            "supplier_id", "trade"
        )
        label_scores = stage(grouped_votes.agg(F.sum("vote").alias("votes")))
        prev_n_clusters = n_clusters
    return _merge_split_clusters(label_scores, hot_suppliers)


def _select_majority_cluster(label_scores: DataFrame) -> DataFrame:
    return label_scores.groupBy("supplier_id").agg(
        weighted_mode("trade", "votes", among=F.lit(True)).alias("trade")
    )


def _merge_split_clusters(label_scores: DataFrame, hot_suppliers: HotKeys) -> DataFrame:
    """Merge clusters with a high cross-cluster vote share, since propagation can converge with a cluster split in two."""
    clusters = stage(_select_majority_cluster(label_scores))
    assigned_labels = clusters.withColumnRenamed("trade", "a")
    cluster_pair_votes = (
        lookup(label_scores, assigned_labels, "supplier_id", hot=hot_suppliers)
        .groupBy("a", "trade")
        .agg(F.sum("votes").alias("votes"))
    )
    is_cross_cluster = F.col("trade") != F.col("a")
    should_merge = (
        F.max(F.when(is_cross_cluster, F.col("votes")))
        >= F.sum("votes") * _CLUSTER_MERGE_THRESHOLD
    )
    merge_edges = cluster_pair_votes.groupBy("a").agg(
        F.when(
            should_merge, weighted_mode("trade", "votes", among=is_cross_cluster)
        ).alias("b")
    )
    joined = lookup(
        clusters,
        connected_components(merge_edges).withColumnRenamed("node", "trade"),
        "trade",
    )
    return joined.select("supplier_id", F.coalesce("component", "trade").alias("trade"))


def _assign_item_clusters(
    edges: DataFrame, clusters: DataFrame, hot_suppliers: HotKeys
) -> DataFrame:
    """Return each item's most common supplier cluster (``trade``) and its share of ``n_sellers`` (``purity``)."""
    return (
        lookup(edges, clusters, "supplier_id", hot=hot_suppliers)
        .groupBy("item", "trade")
        .agg(F.count("*").alias("n"), F.sum("n_lines").alias("n_lines"))
        .groupBy("item")
        .agg(
            weighted_mode("trade", "n", among=F.lit(True)).alias("trade"),
            (F.max("n") / F.sum("n")).alias("purity"),
            F.sum("n").alias("n_sellers"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
