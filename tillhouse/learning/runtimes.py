"""Predict statement runtimes from their workload to help identify slow statements.

Runtime grows as a power of the bytes scanned and shrinks by a constant factor with each increase in
warehouse size. The model is therefore linear in log space, and MLlib fits it in one pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import timestamp_literal
from tillhouse.monitoring.statements import SUCCEEDED, once

# Warehouse sizes in ascending order; each has twice as many nodes as the previous one.
SIZES = (
    "X-Small",
    "Small",
    "Medium",
    "Large",
    "X-Large",
    *(f"{n}X-Large" for n in range(2, 7)),
)

_FEATURE_COLUMNS = ("bytes_scanned", "warehouse_size", "warehouse_type", "query_type")
_NUM_HASH_FEATURES = 128
_RIDGE_PENALTY = 0.001


def filter_comparable_statements(query_history: DataFrame) -> DataFrame:
    """Return successful statements with a known warehouse size, bytes scanned and runtime."""
    valid_statements = query_history.filter(
        (F.col("execution_status") == SUCCEEDED)
        & F.col("warehouse_size").isNotNull()
        & (F.col("bytes_scanned") >= 0)
        & (F.col("total_elapsed_time") >= 0)
    )
    return once(
        valid_statements,
        "start_time",
        *_FEATURE_COLUMNS,
        F.col("total_elapsed_time").alias("actual_ms"),
    )


def predict_runtimes(query_history: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Return ``actual_ms`` and ``expected_ms`` for statements from ``train_cutoff`` onwards.

    The model is trained on earlier statements. If there are none, every prediction is 0.
    """
    statements = _with_features(filter_comparable_statements(query_history))
    is_train = F.col("start_time") < timestamp_literal(train_cutoff)
    train = statements.filter(is_train)
    holdout = statements.filter(~is_train)
    if train.isEmpty():
        predictions = holdout.withColumn("prediction", F.lit(0.0))
    else:
        regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)
        predictions = regression.fit(
            train.withColumn("label", _quantised_log1p("actual_ms"))
        ).transform(holdout)
    expected_ms = F.round(F.expm1(F.greatest("prediction", F.lit(0.0))))
    return predictions.select("query_id", "actual_ms", expected_ms.alias("expected_ms"))


def _quantised_log1p(column: str) -> Column:
    """Round ln(1 + value) to a multiple of 1/256 so sums are exact regardless of task order."""
    return F.rint(F.log1p(column) * 256) / 256


def _with_features(statements: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Warehouse size only applies to statements that scan data.

    Categorical features are hashed, so null and unseen values need no vocabulary. Warehouse size is
    also ordinal-encoded, which lets the model generalise to sizes absent from the training data.
    """
    scans_data = F.col("bytes_scanned") > 0
    size_ordinal = F.array_position(F.lit(list(SIZES)), F.col("warehouse_size"))
    numeric = {
        "scans": scans_data.cast("double"),
        "log_bytes": _quantised_log1p("bytes_scanned"),
        "size_step": F.when(scans_data, size_ordinal).otherwise(0),
    }
    categorical = {
        "size": F.when(scans_data, F.col("warehouse_size")),
        "type": F.when(scans_data, F.col("warehouse_type")),
        "kind": F.concat_ws("/", "query_type", scans_data.cast("string")),
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(categorical), outputCol="slots"
    )
    assembler = VectorAssembler(inputCols=[*numeric, "slots"], outputCol="features")
    return assembler.transform(
        hasher.transform(statements.withColumns(numeric | categorical))
    )
