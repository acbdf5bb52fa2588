"""Compute metric requests with joins and aggregations.

Every metric is represented as partial aggregates that can be merged in any order; for example, an
average is a sum and a count. This allows rows to be pre-aggregated before they are joined or
exploded by grain, and the many side of a join to be reduced to one row per key before the join.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import first_day, first_moment
from tillhouse.metrics.catalog import AVERAGE, COUNT, COUNT_DISTINCT, MAX, MIN, SUM
from tillhouse.metrics.request import Field, MetricRequest
from tillhouse.operators.frames import Tables, union_by_name
from tillhouse.operators.joins import lookup

# Metric kind -> its partial aggregates. A distinct count keeps its values as a grouping column.
_PARTIAL_AGGREGATES = {
    SUM: ("sum",),
    AVERAGE: ("sum", "count"),
    COUNT: ("count",),
    COUNT_DISTINCT: ("value",),
    MIN: ("min",),
    MAX: ("max",),
}
_MERGE_FUNCTIONS: dict[str, Callable[[str], Column]] = {
    "sum": F.sum,
    "count": F.sum,
    "min": F.min,
    "max": F.max,
}

_TIME_COLUMN = "_time"
_PERIOD_COLUMNS = ("grain", "period_start")


def compute_metrics(request: MetricRequest, tables: Tables) -> DataFrame:
    """Return the requested metrics, with one row per grain, period and combination of dimensions.

    Each source row is counted once per group it belongs to, regardless of join fan-out.
    """
    df = _select_partials(request, tables, request.relation)
    metric_joins = [
        name
        for name in request.joins
        if any(f.relation == name for f in request.metrics)
    ]
    has_fanout = any(join.to_many for join in request.joins.values())
    for position, relation in enumerate(request.joins, start=1):
        # The largest table is joined last, so pre-aggregate to one row per join key and group.
        if position == len(request.joins) and not has_fanout:
            df = _merge_partials(df, request.relation)
        df = _join_relation(df, request, tables, relation)
        df = df if relation in metric_joins else df.drop(_join_key_name(relation))

    if _TIME_COLUMN in df.columns:
        should_preaggregate = (
            len(request.grains) > 1 and request.grains[0] != "raw" and not metric_joins
        )
        df = _explode_by_grain(
            _merge_partials(df) if should_preaggregate else df, request
        )
    group_columns = [
        *(_PERIOD_COLUMNS if request.time else ()),
        *(field.alias for field in request.dimensions),
    ]
    if metric_joins:
        df = union_by_name(
            _deduplicate_join_fanout(
                df,
                group_columns,
                name,
                request.relation if name == metric_joins[0] else None,
            )
            for name in metric_joins
        )

    metrics_df = df.groupBy(*group_columns).agg(
        *[_finalize_metric(f).alias(f.alias) for f in request.metrics]
    )
    formatters = {
        f.alias: f.metric.display for f in request.metrics if f.metric.display
    }
    return metrics_df.withColumns(
        {f"{c}_display": formatter(F.col(c)) for c, formatter in formatters.items()}
    )


def _select_partials(
    request: MetricRequest, tables: Tables, relation: str
) -> DataFrame:
    """Filter a relation and select its join keys, dimensions and partial aggregate columns."""
    df = tables[relation]
    for field, condition in request.filters:
        if field.relation == relation:
            df = df.filter(condition(F.col(field.name)))

    columns = {
        _join_key_name(name): F.col(join.key)
        for name, join in request.joins.items()
        if relation in (name, request.relation)
    }
    columns |= {
        f.alias: F.col(f.name) for f in request.dimensions if f.relation == relation
    }
    if request.time and request.time.relation == relation:
        base_grain = (
            request.grains[0]
            if request.grains[0] in ("raw", "MINUTE", "HOUR")
            else "DAY"
        )
        columns[_TIME_COLUMN] = _period_start(
            request.time, request.time.name, base_grain
        )
    for field in request.metrics:
        if field.relation == relation:
            value = F.col(field.metric.column)
            non_null_flag = value.isNotNull().cast("int")
            for part in _PARTIAL_AGGREGATES[field.metric.computed_as]:
                columns[_partial_column_name(field, part)] = (
                    non_null_flag if part == "count" else value
                )
    return df.select(*[column.alias(name) for name, column in columns.items()])


def _join_relation(
    df: DataFrame, request: MetricRequest, tables: Tables, relation: str
) -> DataFrame:
    right_df = _select_partials(request, tables, relation)
    join_type = (
        "inner"
        if any(field.relation == relation for field, _ in request.filters)
        else "left"
    )
    if not request.joins[relation].to_many:
        return lookup(df, right_df, _join_key_name(relation), join_type)
    if _TIME_COLUMN in right_df.columns:
        right_df = _explode_by_grain(right_df, request)
    return df.join(_merge_partials(right_df), _join_key_name(relation), join_type)


def _explode_by_grain(df: DataFrame, request: MetricRequest) -> DataFrame:
    """Explode each row into one row per requested grain, with the start of its period."""
    periods = [
        F.struct(F.lit(grain), _period_start(request.time, _TIME_COLUMN, grain))
        for grain in request.grains
    ]
    return df.select("*", F.inline(F.array(*periods)).alias(*_PERIOD_COLUMNS)).drop(
        _TIME_COLUMN
    )


def _merge_partials(df: DataFrame, relation: str | None = None) -> DataFrame:
    """Merge the partial aggregates of ``relation`` (default: all), grouping by all other columns."""
    partial_columns = _get_partial_columns(df, relation)
    if not partial_columns:
        return df.distinct()
    return df.groupBy(*[c for c in df.columns if c not in partial_columns]).agg(
        *map(_merge_partial_column, partial_columns)
    )


def _deduplicate_join_fanout(
    df: DataFrame,
    group_columns: Sequence[str],
    joined_relation: str,
    base_relation: str | None,
) -> DataFrame:
    """Deduplicate a joined relation's rows so that each join key counts once per group.

    The partial aggregates of ``base_relation`` are merged in the same step to avoid a second pass.
    """
    dedup_aggs = [
        F.max(part).alias(part) for part in _get_partial_columns(df, joined_relation)
    ]
    base_aggs = (
        [
            _merge_partial_column(part)
            for part in _get_partial_columns(df, base_relation)
        ]
        if base_relation
        else []
    )
    return df.groupBy(_join_key_name(joined_relation), *group_columns).agg(
        *dedup_aggs, *base_aggs
    )


def _finalize_metric(field: Field) -> Column:
    """Compute a metric's final value from its partial aggregates."""
    kind = field.metric.computed_as
    if kind == COUNT_DISTINCT:
        return F.count_distinct(_partial_column_name(field, "value"))
    if kind in (MIN, MAX):
        return _MERGE_FUNCTIONS[kind](_partial_column_name(field, kind))
    total = F.sum(_partial_column_name(field, "sum"))
    count = F.sum(_partial_column_name(field, "count"))
    if kind == SUM:
        return total.cast(_sum_type(field.type_of(field.metric.column)))
    return (
        F.try_divide(total.cast("double"), count)
        if kind == AVERAGE
        else F.zeroifnull(count)
    )


def _sum_type(column_type: str) -> str:
    """Return the result type of a sum.

    Decimals with precision up to 18 are widened by ten digits exactly once, regardless of the
    number of aggregation steps.
    """
    decimal_match = re.fullmatch(r"decimal\((\d+),(\d+)\)", column_type)
    if decimal_match and int(decimal_match[1]) <= 18:
        return f"decimal({int(decimal_match[1]) + 10},{decimal_match[2]})"
    return column_type


def _period_start(time_field: Field, column: str, grain: str) -> Column:
    truncate = (
        first_day if time_field.type_of(time_field.name) == "date" else first_moment
    )
    return truncate(column, grain).alias("period_start")


def _join_key_name(relation: str) -> str:
    return f"key:{relation}"


def _partial_column_name(field: Field, part: str) -> str:
    return f"{part}:{field.relation}:{field.metric.column}"


def _get_partial_columns(df: DataFrame, relation: str | None = None) -> list[str]:
    """Return the mergeable partial aggregate columns of ``relation`` (default: all relations)."""
    prefixes = tuple(
        f"{part}:{relation}:" if relation else f"{part}:" for part in _MERGE_FUNCTIONS
    )
    return [column for column in df.columns if column.startswith(prefixes)]


def _merge_partial_column(part: str) -> Column:
    return _MERGE_FUNCTIONS[part.partition(":")[0]](part).alias(part)
