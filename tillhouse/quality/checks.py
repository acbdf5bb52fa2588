"""The four data quality check types. Each can count its failures and return the failing rows.

Failures are counted from a profile: row counts per tested column and value, cast to string. All
checks on a relation share one profile, in which even a heavily skewed value takes a single row.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import Tables, prevent_inlining, union_by_name
from tillhouse.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast, lookup
from tillhouse.scratch import materialize
from tillhouse.session import known_bytes

# Each slice of parent keys costs a scan of the tested column. Above this limit, shuffle instead.
_MAX_SLICES = 8


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column of a relation."""

    column: str
    test: ClassVar[str]

    @property
    def subject(self) -> str:
        """The SQL expression whose values are profiled."""
        return self.column

    @property
    def reads(self) -> tuple[str, ...]:
        """The other relations that the check depends on."""
        return ()

    def blank_passing(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Replace passing values with null to shrink the profile, provided null also passes."""
        return df

    def annotate(
        self, profile_df: DataFrame, subject_index: int, tables: Tables
    ) -> DataFrame:
        """Add any columns that ``failures`` needs to the profile rows for ``subject_index``."""
        return profile_df

    def undecided(self) -> Column:
        """Return the count of rows that neither pass nor fail, per profile row."""
        return F.lit(0)

    @abstractmethod
    def failures(self) -> Column:
        """Return the failure count per profile row; null is treated as zero."""

    @abstractmethod
    def failing_rows(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Return the rows of the relation that fail the check."""


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row with a null value."""

    test: ClassVar[str] = "not_null"

    def failures(self) -> Column:
        return F.when(F.col("value").isNull(), F.col("rows"))

    def failing_rows(self, df: DataFrame, tables: Tables) -> DataFrame:
        return df.filter(F.col(self.column).isNull())


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per duplicated non-null value."""

    test: ClassVar[str] = "unique"

    def failures(self) -> Column:
        return F.when(F.col("value").isNotNull() & (F.col("rows") > 1), 1)

    def failing_rows(self, df: DataFrame, tables: Tables) -> DataFrame:
        duplicates_df = df.groupBy(self.column).count().filter(F.col("count") > 1)
        return lookup(df, duplicates_df, self.column, "left_semi").select(*df.columns)


@dataclass(frozen=True)
class Relationships(Check):
    """Fails once for each row whose non-null value is missing from that column of ``parent``.

    If the parent can be broadcast, only the values that it lacks are shuffled. ``broadcast_bytes``
    raises the session's limit for that, which pays where the relation is far larger than it.
    A parent of a few times that size is broadcast in slices, one after the other.
    """

    parent: str
    broadcast_bytes: int = 0
    test: ClassVar[str] = "relationships"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.parent,)

    def blank_passing(self, df: DataFrame, tables: Tables) -> DataFrame:
        parent_df = tables[self.parent]
        if (num_slices := self._slices(parent_df)) is None:
            return df
        value = F.col(self.column).cast("string")
        join_key = f"{self.column}_of_{self.parent}"
        lookup_df = parent_df.select(value.alias(join_key))
        is_orphan = F.isnull(join_key)
        if num_slices > 1:
            lookup_df = _find_missing_values(
                df.select(value.alias(join_key)), lookup_df, num_slices
            )
            is_orphan = F.isnotnull(join_key)
            if self._slices(lookup_df) != 1:
                return df
        joined_df = df.join(
            F.broadcast(lookup_df.distinct()), value == F.col(join_key), "left"
        )
        return joined_df.withColumn(self.column, F.when(is_orphan, value)).drop(
            join_key
        )

    def annotate(
        self, profile_df: DataFrame, subject_index: int, tables: Tables
    ) -> DataFrame:
        # Unlike a literal, the exploded index stays a join key, so the profile is not reshuffled.
        parent_keys_df = self._known(tables).select(
            prevent_inlining(F.lit(subject_index)).alias("subject"),
            F.col(self.column).cast("string").alias("value"),
            F.lit(True).alias(f"{self.column}_in_{self.parent}"),
        )
        return profile_df.join(parent_keys_df, ["subject", "value"], "left")

    def failures(self) -> Column:
        is_orphan = F.isnotnull("value") & F.isnull(f"{self.column}_in_{self.parent}")
        return F.when(is_orphan, F.col("rows"))

    def failing_rows(self, df: DataFrame, tables: Tables) -> DataFrame:
        non_null_df = df.filter(F.col(self.column).isNotNull())
        return lookup(
            non_null_df, self._known(tables), self.column, "left_anti"
        ).select(*df.columns)

    def _known(self, tables: Tables) -> DataFrame:
        return tables[self.parent].select(self.column).distinct()

    def _slices(self, keys_df: DataFrame) -> int | None:
        """Return the number of slices needed to broadcast the keys, or None if over the limit."""
        if not fits_broadcast(keys_df, _MAX_SLICES * self.broadcast_bytes):
            return None
        can_broadcast = fits_broadcast(keys_df, self.broadcast_bytes)
        slices_by_size = (
            1 if can_broadcast else known_bytes(keys_df) / self.broadcast_bytes
        )
        num_slices = math.ceil(
            max(slices_by_size, keys_df.count() / MAX_BROADCAST_ROWS)
        )
        return num_slices if num_slices <= _MAX_SLICES else None


@dataclass(frozen=True)
class Expression(Check):
    """Counts one failure per row where the SQL ``condition`` is false; null counts as undecided."""

    condition: str
    test: ClassVar[str] = "expression"

    @property
    def subject(self) -> str:
        return self.condition

    def failures(self) -> Column:
        return F.when(F.col("value") == "false", F.col("rows"))

    def undecided(self) -> Column:
        return F.when(F.col("value").isNull(), F.col("rows"))

    def failing_rows(self, df: DataFrame, tables: Tables) -> DataFrame:
        return df.filter(~F.expr(self.condition))


def summarize(relation: str, checks: Sequence[Check], tables: Tables) -> DataFrame:
    """Return one row per check with its checked, failure and undecided counts and its status.

    All checks share one scan. A check may null out a column's passing values only if no other
    check references that column.
    """
    subjects = list(dict.fromkeys(check.subject for check in checks))
    values = F.array(*(F.expr(subject).cast("string") for subject in subjects))
    df = tables[relation]
    for check in checks:
        if sum(check.column.lower() in other.subject.lower() for other in checks) == 1:
            df = check.blank_passing(df, tables)
    profile_df = (
        df.select(F.posexplode(values).alias("subject", "value"))
        .groupBy("subject", "value")
        .agg(F.count("*").alias("rows"))
    )
    for check in checks:
        profile_df = check.annotate(profile_df, subjects.index(check.subject), tables)
    result_structs = [
        _build_result_struct(check, subjects.index(check.subject)) for check in checks
    ]
    results_df = profile_df.agg(F.array(*result_structs).alias("results")).select(
        F.inline("results")
    )
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail")
    return results_df.select(
        F.lit(relation).alias("relation"), "*", status.alias("status")
    )


def _find_missing_values(
    values_df: DataFrame, reference_df: DataFrame, num_slices: int
) -> DataFrame:
    """Return distinct non-null values not in ``reference_df``. The inputs share a single column."""
    (column,) = values_df.columns

    def anti_join_slice(slice_index: int) -> DataFrame:
        in_slice = F.isnotnull(column) & (
            F.pmod(F.xxhash64(column), F.lit(num_slices)) == slice_index
        )
        missing_df = values_df.filter(in_slice).join(
            F.broadcast(reference_df.filter(in_slice)), column, "left_anti"
        )
        return materialize(missing_df.distinct())

    return union_by_name(map(anti_join_slice, range(num_slices)))


def _build_result_struct(check: Check, subject_index: int) -> Column:
    def sum_counts(counts: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("subject") == subject_index, counts)), F.lit(0)
        )

    return F.struct(
        F.lit(check.column).alias("column_name"),
        F.lit(check.test).alias("test"),
        sum_counts(F.col("rows")).alias("rows_checked"),
        sum_counts(check.failures()).alias("failures"),
        sum_counts(check.undecided()).alias("undecided"),
    )
