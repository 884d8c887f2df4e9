"""Supplier segmentation using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import stage


def segment_suppliers(orders: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster suppliers by order recency, frequency and mean monetary value (RFM).

    Only orders with a date and a positive total are included. The three features are log-transformed
    and standardized, so neither their units nor a few very large suppliers dominate.
    """
    eligible_orders = orders.filter(
        F.isnotnull("order_date") & (F.col("total_amount") > 0)
    )
    suppliers = stage(
        eligible_orders.groupBy("supplier_id")
        .agg(
            F.count("*").alias("n_orders"),
            (F.sum("total_amount").cast("double") / F.count("*")).alias("mean_total"),
            F.max("order_date").alias("last_order"),
        )
        .withColumn(
            "idle_days",
            F.datediff(eligible_orders.agg(F.max("order_date")).scalar(), "last_order"),
        )
        .drop("last_order")
    )
    if suppliers.isEmpty():
        return suppliers.withColumn("segment", F.lit(0))
    features = [F.log("n_orders"), F.log("mean_total"), F.log1p("idle_days")]
    stats = suppliers.agg(
        *(F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in features)
    ).first()
    scaled_features = (
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
    )
    training_data = suppliers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # The block solver fails when there are fewer distinct points than centroids.
    k_means = KMeans(
        k=n_segments,
        seed=1,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    return k_means.fit(training_data).transform(training_data).drop("features")
