"""Parse CSV deliveries, provided as numbered file lines, into typed rows.

Each file has its own header and column order, and malformed lines are quarantined with a reason
rather than read as nulls. Spark's CSV reader supports neither, so lines are split and validated
with column expressions. Only headers are joined, so a file never has to be processed in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import prevent_inlining, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.schema import Columns
from tillhouse.scratch import materialize
from tillhouse.session import run_together
from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.storage.store import Store

# Each dataset has the schema of its raw table, minus the load timestamp.
DATASETS: dict[str, Columns] = {
    dataset: {
        c: dtype
        for c, dtype in RAW_TABLES[f"raw_{dataset}"].items()
        if c != "loaded_at"
    }
    for dataset in ("customers", "stores", "products", "supplies", "orders", "items")
}

# Required format for each non-string data type.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]{1,15}",
    "boolean": r"(?i:true|false)",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}",
    "decimal(6,4)": r"[0-9]{1,2}(?:\.[0-9]{1,4})?",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_lines(lines_df: DataFrame, datasets: Sequence[str] = ()) -> DataFrame:
    """Parse CSV lines, adding a ``status`` and the typed columns of every dataset.

    The status is 'accepted', 'rejected', or 'ignored' for headers and empty lines. Only rejected
    lines have a ``reason`` and retain their text. If ``datasets`` is given, only those are parsed.
    """
    if datasets:
        lines_df = lines_df.filter(F.col("dataset").isin(*datasets))
    schemas = {dataset: DATASETS[dataset] for dataset in datasets or DATASETS}
    dtypes = {
        name: dtype for columns in schemas.values() for name, dtype in columns.items()
    }
    raw_values = {
        name: F.expr(f"nullif(get(fields, `{name}_at`), '')") for name in dtypes
    }

    reason = (
        F.when(F.col("fields").isNull(), "bad_quotes")
        .when(~F.col("header_of").eqNullSafe(F.col("dataset")), "bad_header")
        .when(F.size("fields") != F.col("width"), "wrong_field_count")
    )
    for name, dtype in dtypes.items():
        if dtype in _TYPE_PATTERNS:
            is_valid = (
                raw_values[name].rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z")
                & F.col(name).isNotNull()
            )
            reason = reason.when(
                raw_values[name].isNotNull() & ~is_valid, f"bad_{name}"
            )

    is_record = (F.col("line_no") != 1) & (F.col("line_text") != "")
    is_rejected = F.col("reason").isNotNull()
    status = (
        F.when(is_rejected, "rejected").when(is_record, "accepted").otherwise("ignored")
    )
    return (
        lookup(lines_df, materialize(_parse_headers(lines_df, schemas)), "file_name")
        .withColumn("fields", prevent_inlining(_split_csv_line(F.col("line_text"))))
        .withColumns(
            {name: raw_values[name].try_cast(dtype) for name, dtype in dtypes.items()}
        )
        .withColumn("reason", prevent_inlining(F.when(is_record, reason)))
        .withColumns(
            {"status": status, "line_text": F.when(is_rejected, F.col("line_text"))}
        )
        .select(*lines_df.columns, "status", "reason", *dtypes)
    )


def typed_rows(parsed_df: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's accepted rows with its declared columns, source file and line number."""
    is_accepted = (F.col("dataset") == dataset) & (F.col("status") == "accepted")
    return parsed_df.filter(is_accepted).select(
        "file_name", "line_no", *DATASETS[dataset]
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source file, line number and rejection reason."""
    rejected_df = parsed_df.filter(F.col("status") == "rejected")
    return rejected_df.select("file_name", "line_no", "dataset", "reason", "line_text")


def file_summary(parsed_df: DataFrame) -> DataFrame:
    """Count accepted and rejected lines per file."""
    counts = [
        F.count_if(F.col("status") == s).alias(s) for s in ("accepted", "rejected")
    ]
    return parsed_df.groupBy("file_name", "dataset").agg(*counts)


def load_delivery(
    lines_df: DataFrame, store: Store, datasets: Sequence[str] = ()
) -> None:
    """Atomically replace each dataset's typed table and the ``rejected`` and ``files`` tables.

    Each line is parsed once. If ``datasets`` is given, stored data for the others is preserved.
    """
    parsed_df = materialize(parse_lines(lines_df, datasets))
    tables = {
        dataset: typed_rows(parsed_df, dataset) for dataset in datasets or DATASETS
    }
    is_other_dataset = ~F.col("dataset").isin(*datasets) if datasets else F.lit(False)
    with store.run() as txn:
        for name, df in (
            ("rejected", rejected_lines(parsed_df)),
            ("files", file_summary(parsed_df)),
        ):
            tables[name] = union_by_name(
                [df, txn.get(name, like=df).filter(is_other_dataset)]
            )
        run_together(store.spark, lambda name: txn.replace(name, tables[name]), tables)


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if a quote is unclosed or misplaced."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        F.transform(raw_fields, unquote),
    )


def _parse_headers(lines_df: DataFrame, schemas: Mapping[str, Columns]) -> DataFrame:
    """Parse each file's header into its dataset (``header_of``), ``width`` and column positions.

    Columns missing from the header get position -1, which never resolves to a field.
    """
    dataset_matches = [
        F.when(F.sort_array("names") == F.lit(sorted(columns)), dataset)
        for dataset, columns in schemas.items()
    ]
    positions = {
        f"{name}_at": F.expr(f"CAST(array_position(names, '{name}') - 1 AS int)")
        for columns in schemas.values()
        for name in columns
    }
    return (
        lines_df.filter(F.col("line_no") == 1)
        .select(
            "file_name",
            prevent_inlining(_split_csv_line(F.col("line_text"))).alias("names"),
        )
        .withColumns(
            {
                "header_of": F.coalesce(*dataset_matches),
                "width": F.size("names"),
                **positions,
            }
        )
        .drop("names")
    )
