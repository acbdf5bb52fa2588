"""Detect which days' orders changed between two runs, without retaining the previous orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import day_of
from tillhouse.operators.changes import fingerprints
from tillhouse.storage.store import Store


def changed_days(store: Store, orders: DataFrame) -> DataFrame:
    """Store a fingerprint of each day's current orders and compare it with the previous run's.

    The fingerprint excludes ``loaded_at``, so a re-sent identical order doesn't count as a change.
    """
    content_cols = [column for column in orders.columns if column != "loaded_at"]
    daily_fingerprints = fingerprints(
        orders.withColumn("day", day_of("ordered_at")), ["day"], content_cols
    )
    with store.run() as txn:
        old = txn.get("fingerprints", like=daily_fingerprints).toDF(
            "old_day", "old_rows", "old_fingerprint"
        )
        new = txn.replace("fingerprints", daily_fingerprints).toDF(
            "new_day", "new_rows", "new_fingerprint"
        )
    return old.join(new, F.col("old_day").eqNullSafe(F.col("new_day")), "full").select(
        F.coalesce("old_day", "new_day").alias("order_date"),
        F.zeroifnull("old_rows").alias("old_rows"),
        F.zeroifnull("new_rows").alias("new_rows"),
        "old_fingerprint",
        "new_fingerprint",
        (~F.col("old_fingerprint").eqNullSafe(F.col("new_fingerprint"))).alias(
            "changed"
        ),
    )
