"""Data dictionary: descriptions and null counts of published columns, plus metric definitions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.metrics.catalog import MODELS
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.plans.glossary import get_column_description, label_of
from tillhouse.plans.relations import REPORTING, TABLE, Project, Relation
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_together


def column_entries(warehouse: Warehouse, project: Project) -> DataFrame:
    """Return the data type, label, description and null count of each published column.

    All columns of a relation are profiled in a single scan.
    """

    def profile_relation(relation: Relation) -> list[tuple]:
        name, df = relation.name, warehouse[relation.name]
        row_count, *non_null_counts = df.agg(
            F.count("*"), *map(F.count, df.columns)
        ).first()
        return [
            (
                name,
                c,
                relation.layer,
                dtype,
                label_of(c),
                get_column_description(name, c),
                row_count,
                row_count - n,
            )
            for (c, dtype), n in zip(df.dtypes, non_null_counts, strict=True)
        ]

    return create_small_dataframe(
        warehouse.spark,
        list(chain(*run_together(warehouse.spark, profile_relation, project.values()))),
        "relation string, column_name string, layer string, data_type string, label string, "
        "description string, row_count bigint, null_count bigint",
    )


def metric_entries(spark: SparkSession) -> DataFrame:
    """Return each declared metric with its label and description."""
    rows = [
        (
            relation,
            name,
            metric.kind,
            metric.column,
            label_of(name),
            metric.description(relation),
        )
        for relation, model in MODELS.items()
        for name, metric in model.metrics.items()
    ]
    columns = ("relation", "metric", "kind", "column_name", "label", "description")
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in columns)
    )


COLUMN_CATALOG = Relation("column_catalog", REPORTING, TABLE, column_entries, (), {})
METRIC_CATALOG = Relation("metric_catalog", REPORTING, TABLE, metric_entries, (), {})


def publish_dictionary(warehouse: Warehouse, project: Project) -> None:
    """Overwrite the ``column_catalog`` and ``metric_catalog`` tables for a built project."""
    warehouse.publish(COLUMN_CATALOG, column_entries(warehouse, project), {})
    warehouse.publish(METRIC_CATALOG, metric_entries(warehouse.spark), {})
