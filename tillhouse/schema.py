"""Schema declarations and DataFrame schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Column name -> data type, in the format of ``DataFrame.dtypes``.
Columns = Mapping[str, str]


class SchemaError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def require_columns(
    name: str, df: DataFrame, expected: Columns, exact: bool = True
) -> None:
    """Raise ``SchemaError`` listing any mismatches. Extra columns are allowed unless ``exact``."""
    actual = dict(df.dtypes)
    errors = [
        f"{column} is {actual.get(column, 'missing')}, declared as {data_type}"
        for column, data_type in expected.items()
        if actual.get(column) != data_type
    ]
    if exact:
        errors += [
            f"{column} is not declared" for column in actual if column not in expected
        ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
