"""Platform service spend, computed from meter readings and the published rate sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.clock import HOUR, day_of, first_moment, from_micros, to_micros
from tillhouse.operators.calendars import fill_days
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import latest

COMPUTE = "Compute"
CLOUD_SERVICES = "Cloud Services"

USAGE_TOTAL_TYPE = "decimal(28,9)"

# The finest grain of the daily bill.
INVOICE_LINE_KEYS = ("service", "storage_type", "warehouse_name", "database_name")


def aggregate_usage(metering: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum deduplicated readings per group, gross and net of the cloud services allowance."""
    usage_amount = F.zeroifnull("usage_amount")
    adjustment = F.zeroifnull("cloud_services_adjustment")
    return (
        metering.select(
            "reading_id", *group_cols, "usage_amount", "cloud_services_adjustment"
        )
        .distinct()
        .groupBy(*group_cols)
        .agg(
            F.sum(usage_amount).cast(USAGE_TOTAL_TYPE).alias("usage"),
            F.sum(usage_amount + adjustment)
            .cast(USAGE_TOTAL_TYPE)
            .alias("usage_net_cloud_services"),
        )
    )


def daily_rates(metering: DataFrame, rate_sheet: DataFrame) -> DataFrame:
    """Return each service's daily rate, from its first rate to the last date in either table.

    The rate sheet has gaps and restatements. The latest published rate per date is forward-filled.
    """
    dates = rate_sheet.select("rate_date").union(metering.select(day_of("start_time")))
    max_date = dates.agg(F.max("rate_date")).scalar()
    valid_rates = rate_sheet.filter(F.col("usage_rate").isNotNull())
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("service").orderBy("rate_date")
    )
    return (
        latest(valid_rates, ["service", "rate_date"], ["published_at"])
        .withColumn(
            "holds_through", F.coalesce(F.date_sub(next_rate_date, 1), max_date)
        )
        .withColumn("date", F.explode(F.sequence("rate_date", "holds_through")))
        .withColumn("is_carried", F.col("rate_date") < F.col("date"))
        .select("date", "service", "usage_rate", "usage_unit", "currency", "is_carried")
    )


def daily_spend(metering: DataFrame, rate_sheet: DataFrame) -> DataFrame:
    """Return daily usage and spend per invoice line. Unpriced usage is kept with null spend."""
    usage = aggregate_usage(
        metering.withColumn("date", day_of("start_time")), ["date", *INVOICE_LINE_KEYS]
    )
    usage_with_rates = lookup(
        usage, daily_rates(metering, rate_sheet), ["date", "service"]
    )
    return usage_with_rates.select(
        *usage.columns, *_spend_columns(), "currency", "usage_unit", "usage_rate"
    )


def hourly_spend(metering: DataFrame, rates: DataFrame) -> DataFrame:
    """Return hourly usage and spend per service at ``daily_rates``, zero-filling missing hours."""
    readings = metering.withColumn("hour_start", first_moment("start_time", "HOUR"))
    bounds = readings.agg(
        F.min("hour_start").alias("first"), F.max("hour_start").alias("last")
    )
    hours = bounds.select(
        F.sequence(to_micros("first"), to_micros("last"), F.lit(HOUR))
    ).scalar()
    hourly_spine = (
        readings.select("service")
        .distinct()
        .withColumn("hours", hours)
        .select("service", F.explode("hours").alias("hour"))
        .select("service", from_micros(F.col("hour")).alias("hour_start"))
    )
    usage = aggregate_usage(
        union_by_name([readings, hourly_spine]), ["hour_start", "service"]
    )
    usage_with_date = usage.withColumn("date", day_of("hour_start"))
    usage_with_rates = lookup(usage_with_date, rates, ["date", "service"])
    return usage_with_rates.select(*usage.columns, *_spend_columns())


def remaining_balance(
    spend: DataFrame, prepaid: float, lookback_days: int = 28
) -> DataFrame:
    """Return the end-of-day ``prepaid`` balance per currency, given ``daily_spend`` output.

    The balance is drawn down by spend net of the allowance and can go negative. Days without spend
    are zero-filled. ``days_left`` is how long the balance lasts at the average spend of the last
    ``lookback_days``. Unpriced usage has no currency and is excluded.
    """
    currency_window = Window.partitionBy("currency").orderBy("date")
    rolling_avg_spend = F.avg("spend").over(
        currency_window.rowsBetween(1 - lookback_days, 0)
    )
    return (
        spend.filter(F.col("currency").isNotNull())
        .groupBy("date", "currency")
        .agg(F.sum("spend_net_cloud_services").alias("spend"))
        .transform(fill_days, ["currency"], "date")
        .withColumn("spend_to_date", F.sum("spend").over(currency_window))
        .withColumn("remaining_balance", prepaid - F.col("spend_to_date"))
        .withColumn(
            "days_left",
            F.when(
                rolling_avg_spend > 0,
                F.greatest("remaining_balance", F.lit(0.0)) / rolling_avg_spend,
            ),
        )
    )


def spend_spikes(spend: DataFrame, days: int = 14, factor: float = 1.5) -> DataFrame:
    """Detect spend spikes per invoice line in ``daily_spend`` output.

    A spike exceeds ``factor`` times ``recent_high``, the maximum net spend in the preceding
    ``days``. Using the maximum tolerates weekly peaks. Lines with a shorter history are skipped.
    """
    line_keys = [*INVOICE_LINE_KEYS, "currency"]
    line_window = Window.partitionBy(*line_keys).orderBy(F.unix_date("date"))
    recent_high = F.greatest(
        F.max("spend").over(line_window.rangeBetween(-days, -1)), F.lit(0.0)
    )
    age_days = F.date_diff("date", F.min("date").over(line_window))
    return (
        spend.select(
            "date", *line_keys, F.col("spend_net_cloud_services").alias("spend")
        )
        .filter(F.col("spend").isNotNull())
        .withColumns({"recent_high": recent_high, "age": age_days})
        .filter(
            (F.col("age") >= days) & (F.col("spend") > factor * F.col("recent_high"))
        )
        .withColumn("excess", F.col("spend") - F.col("recent_high"))
        .drop("age")
    )


def _spend_columns() -> list[Column]:
    rate = F.col("usage_rate").cast("double")
    return [
        (F.col("usage") * rate).alias("spend"),
        (F.col("usage_net_cloud_services") * rate).alias("spend_net_cloud_services"),
    ]
