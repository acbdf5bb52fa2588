"""Change detection between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REARRANGED = "(values moved between rows)"


def fingerprints(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``row_count`` and a ``fingerprint`` of ``value_cols`` for each group.

    Each row gets two 64-bit hashes of its values in column order. The hashes are summed exactly, so
    the result is independent of row order and partitioning, and duplicate rows do not cancel out.
    """
    hash_sums = [F.sum(_row_hash(seed, map(F.col, value_cols))) for seed in (1, 2)]
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.sha2(F.concat_ws(":", F.count("*"), *hash_sums), 256).alias("fingerprint"),
    )


def changed_columns(old: DataFrame, new: DataFrame) -> list[str]:
    """Return the columns that exist in only one table or whose values differ between the two.

    ``REARRANGED`` is appended if the remaining columns match individually but not as whole rows.
    Each table is scanned twice and needs no key. Doubles are compared in single precision, because
    their least significant digits depend on summation order.
    """

    def compute_checksums(
        df: DataFrame, column_groups: Mapping[str, Sequence[str]]
    ) -> set[tuple]:
        values = {
            c: F.col(c).cast("float" if t == "double" else t) for c, t in df.dtypes
        }
        hash_sums = [
            F.sum(_row_hash(0, map(values.get, columns))).alias(name)
            for name, columns in column_groups.items()
        ]
        return set(df.agg(*hash_sums).first().asDict().items())

    old_checksums, new_checksums = (
        compute_checksums(df, {c: [c] for c in df.columns}) for df in (old, new)
    )
    changed = sorted({column for column, _ in old_checksums ^ new_checksums})
    unchanged = {"rest": [column for column in old.columns if column not in changed]}
    is_rearranged = unchanged["rest"] and compute_checksums(
        old, unchanged
    ) != compute_checksums(new, unchanged)
    return [*changed, REARRANGED] if is_rearranged else changed


def _row_hash(seed: int, values: Iterable[Column]) -> Column:
    """Hash a row to a decimal for exact sums. Null flags are added since xxhash64 skips nulls."""
    parts = [part for value in values for part in (F.isnull(value), value)]
    return F.xxhash64(F.lit(seed), *parts).cast("decimal(19,0)")


def differing_fields(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return the names of the ``fields`` that differ between two structs (null-safe comparison)."""
    return F.array_compact(
        F.array(*[F.when(~old[f].eqNullSafe(new[f]), f) for f in fields])
    )


def compare_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Diff two snapshots of a table with a full outer join on a unique, non-null ``key``.

    Returns one row per key with the structs ``old`` and ``new``, the array ``differing`` of changed
    column names, and ``change``: 'added', 'removed', 'changed' or 'same'.
    """
    value_cols = [column for column in old.columns if column != key]
    differing = differing_fields(F.col("old"), F.col("new"), value_cols)
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("changed")
    )
    return (
        old.select(key, F.struct(*value_cols).alias("old"))
        .join(new.select(key, F.struct(*value_cols).alias("new")), key, "full")
        .withColumns({"differing": differing, "change": change_type})
    )
