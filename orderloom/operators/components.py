"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.lookup import HotKeys, hot_keys, lookup
from orderloom.sources.scratch import intermediates, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return staged ``(node, component)`` labels for the undirected ``edges`` (columns ``a`` and ``b``).

    ``component`` is a representative node of the component. Nodes with only self-loops are omitted.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The graph
    shrinks by a constant factor regardless of topology, so even a long chain takes a logarithmic
    number of progressively cheaper iterations, and no adjacency list is ever materialized.
    """
    with intermediates() as scope:
        edges = stage(_canonicalize_edges(edges))
        iterations = []
        while not iterations or not edges.isEmpty():
            merges = stage(_find_min_neighbours(edges, seed=len(iterations)))
            hot_nodes, hot_components = hot_keys(
                merges, "node", "component", weight="degree"
            )
            edges = stage(
                _canonicalize_edges(
                    _relabel(
                        _relabel(edges, "a", merges, hot_nodes), "b", merges, hot_nodes
                    )
                )
            )
            iterations.append((merges, hot_components))

        labels, _ = iterations.pop()
        for previous_merges, hot in reversed(iterations):
            labels = _relabel(previous_merges, "component", labels, hot)
        return scope.result(labels.select("node", "component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("hash"), F.col(column).alias("node")
        )
        for column in "ab"
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("component"), F.count("*").alias("degree")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame, hot: HotKeys) -> DataFrame:
    mapping_df = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    return (
        lookup(df, mapping_df, column, hot=hot)
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )
