"""Segment customers by order frequency, basket size and share of drink items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.staging import DRINK_TYPE
from tillhouse.operators.clustering import cluster
from tillhouse.scratch import materialize


def build_customer_features(item_fact: DataFrame) -> DataFrame:
    """Compute ``orders``, ``items_per_order`` and ``drink_share`` for each known customer."""
    return (
        item_fact.filter(F.col("customer_sk").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            (F.count("*") / F.count_distinct("order_id")).alias("items_per_order"),
            (F.count_if(F.col("product_type") == DRINK_TYPE) / F.count("*")).alias(
                "drink_share"
            ),
        )
    )


def segment_customers(item_fact: DataFrame, segments: int = 4) -> DataFrame:
    """Cluster customers and return their features with the assigned ``segment``.

    Counts are log-transformed so that a single high-volume outlier does not form its own cluster.
    """
    customer_features = materialize(build_customer_features(item_fact))
    feature_cols = [F.ln("orders"), F.ln("items_per_order"), F.col("drink_share")]
    return customer_features.withColumn(
        "segment", cluster(customer_features, feature_cols, segments)
    )
