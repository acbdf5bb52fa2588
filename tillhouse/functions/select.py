"""SELECT statements usable as both DataFrame transformations and catalog views."""

from __future__ import annotations

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import DataFrame


class Select:
    """Decorator for a function that builds a SELECT statement from a source relation name.

    Permanent views require SQL text, so relations published as views are defined this way.
    ``over(name)`` returns the view's SQL, and calling the instance applies it to a DataFrame.
    """

    def __init__(self, build_sql: Callable[[str], str]):
        update_wrapper(self, build_sql)
        self.over = build_sql

    def __call__(self, df: DataFrame) -> DataFrame:
        template = self.over("<source>").replace("{", "{{").replace("}", "}}")
        return df.sparkSession.sql(template.replace("<source>", "{source}"), source=df)


def projection(description: str, **columns: str) -> Select:
    """Build a projection from keyword arguments mapping output columns to SQL expressions."""
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    select = Select(lambda source: f"SELECT {select_list} FROM {source}")
    select.__doc__ = description
    return select
