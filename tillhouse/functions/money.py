"""Monetary expressions. Amounts use exact decimals; only ratios use floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"
MONEY_TOTAL = "decimal(26,2)"


def cents_to_dollars_sql(cents: str) -> str:
    """Return SQL that converts integer cents to decimal dollars, for use in view definitions."""
    return f"CAST(CAST({cents} AS decimal(16,0)) * 0.01 AS {MONEY})"


def cents_to_dollars(cents: str) -> Column:
    """Convert integer cents to decimal dollars."""
    return F.expr(cents_to_dollars_sql(cents))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts, treating nulls as zero."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def margin_percent(profit_col: str, revenue_col: str) -> Column:
    """Return profit as a percentage of revenue, or zero if revenue is null or not positive."""
    margin = 100 * F.col(profit_col).cast("double") / F.col(revenue_col).cast("double")
    return F.when(F.col(revenue_col) > 0, margin).otherwise(0.0)


def in_thousands(amount: Column) -> Column:
    """Format dollars in thousands for dashboards, e.g. 1234567.00 as ``$1,234.57 K``."""
    thousands = F.round(amount * F.expr("0.001"), 2)
    prefix = F.when(thousands < 0, "-$").otherwise("$")
    return F.concat(prefix, F.format_number(F.abs(thousands), 2), F.lit(" K"))
