"""Ingestion audits for missing or low-volume loads and orders corrected after loading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import day_of
from tillhouse.functions.money import MONEY_TOTAL
from tillhouse.marts.states import ORDER_RANKING, order_versions
from tillhouse.operators.calendars import fill_days
from tillhouse.operators.changes import differing_fields
from tillhouse.operators.frames import Tables, labelled, union_by_name
from tillhouse.scratch import materialize
from tillhouse.sources.schemas import ARRIVAL_TIME_COLUMNS

# Sources that are expected to load new rows every day.
DAILY_FEEDS = ("raw_orders", "raw_items", "query_history")


def load_volumes(
    sources: Tables, as_of: date | None = None, lookback_weeks: int = 4
) -> DataFrame:
    """Compare each source's daily row count with its baseline for that weekday.

    Dates range from a source's first load through ``as_of`` (default: the latest load date of any
    source), so a stalled feed is still reported. ``usual_rows`` is the mean of the previous
    ``lookback_weeks`` non-empty loads on the same weekday, so outages do not lower the baseline.
    The status is 'missing' for zero rows where a baseline exists, 'low' for under half the
    baseline, and 'ok' otherwise. A build cannot distinguish incomplete loads from low-activity
    days, so its tests still pass on them.
    """
    loads_df = materialize(
        union_by_name(
            sources[source]
            .groupBy(day_of(ARRIVAL_TIME_COLUMNS[source]).alias("load_date"))
            .agg(F.count("*").alias("row_count"))
            .transform(labelled, source=source)
            for source in DAILY_FEEDS
        )
    )
    end_date = F.lit(as_of or loads_df.agg(F.max("load_date")).first()[0]).cast("date")
    loads_df = loads_df.filter(F.col("load_date") <= end_date)
    padded_df = union_by_name(
        [loads_df, loads_df.withColumns({"load_date": end_date, "row_count": F.lit(0)})]
    )
    daily_df = padded_df.groupBy("source", "load_date").agg(
        F.sum("row_count").alias("row_count")
    )

    weekday_window = Window.partitionBy("source", F.weekday("load_date")).orderBy(
        "load_date"
    )
    preceding_window = weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_counts = F.collect_list(F.nullifzero("row_count")).over(preceding_window)
    baseline = F.try_divide(
        F.aggregate("recent", F.lit(0.0), lambda acc, x: acc + x), F.size("recent")
    )
    is_low = F.col("row_count") < F.col("usual_rows") / 2
    status = F.when(is_low & (F.col("row_count") == 0), "missing").when(is_low, "low")
    return (
        fill_days(daily_df, ["source"], "load_date")
        .withColumn("recent", F.slice(F.reverse(prior_counts), 1, lookback_weeks))
        .select(*daily_df.columns, baseline.alias("usual_rows"))
        .withColumn("status", status.otherwise("ok"))
    )


def order_corrections(raw_orders: DataFrame) -> DataFrame:
    """Find orders whose latest version differs from the first, with changed columns and load times.

    These corrections explain restatements of reported figures; ``total_change`` gives the amount.
    """
    version = F.struct(*ORDER_RANKING)
    first = F.col("first")
    last = F.col("last")
    changed_columns = differing_fields(
        first, last, [c for c in ORDER_RANKING if c != "loaded_at"]
    )
    return (
        order_versions(raw_orders)
        .groupBy("order_id")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .filter(F.size(changed_columns) > 0)
        .select(
            "order_id",
            first["loaded_at"].alias("first_loaded_at"),
            last["loaded_at"].alias("last_loaded_at"),
            F.array_join(changed_columns, ",").alias("changed_columns"),
            (last["order_total"] - first["order_total"])
            .cast(MONEY_TOTAL)
            .alias("total_change"),
        )
    )
