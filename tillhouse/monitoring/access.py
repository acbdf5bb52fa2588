"""Table and object access by query and user, derived from the access log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import first_day
from tillhouse.functions.logs import full_name_sql, table_names_sql
from tillhouse.functions.select import Select
from tillhouse.functions.sketches import distinct_sketch

# Prefix the query ID with its length so that different pairs never concatenate to the same string.
_UNIQUE_ID_EXPR = (
    "md5(concat(length(query_id), ':', query_id, full_table_name)) AS _unique_id"
)


def extract_table_names(objects: str) -> Column:
    """Extract the distinct fully qualified table names from an object array in the access log."""
    return F.expr(table_names_sql(objects))


@Select
def base_table_access(access_history: str) -> str:
    """Select one row per query and base table it read, including tables read through views."""
    return _table_access(access_history, "base_objects")


@Select
def direct_table_access(access_history: str) -> str:
    """Select one row per query and table referenced directly in the query text."""
    return _table_access(access_history, "direct_objects")


def _table_access(access_history: str, objects: str) -> str:
    """Build SQL that returns one row per query and table in the ``objects`` array.

    Rows are deduplicated before the arrays are exploded, to reduce shuffle size. The inner explode
    only prevents Spark from evaluating the table names expression twice.
    """
    return f"""
        SELECT query_start_time, user_name, full_table_name, query_id, {_UNIQUE_ID_EXPR}
        FROM (SELECT DISTINCT query_id, query_start_time, user_name, table_names
              FROM {access_history}
              LATERAL VIEW explode(array({table_names_sql(objects)})) AS table_names)
        LATERAL VIEW explode(table_names) AS full_table_name"""


def explode_accessed_objects(access_history: DataFrame, objects: str) -> DataFrame:
    """Explode the ``objects`` array into one row per query and fully qualified object of any type."""
    exploded_df = access_history.withColumn("entry", F.explode(objects))
    full_name = F.expr(full_name_sql("entry")).alias("full_object_name")
    query_columns = ("query_start_time", "user_name")
    objects_df = exploded_df.select(
        "query_id", "entry.object_domain", full_name, *query_columns
    )
    return objects_df.dropna(subset=["object_domain", "full_object_name"]).distinct()


@Select
def tables_among(objects: str) -> str:
    """Select table accesses from stored ``explode_accessed_objects`` output, without a shuffle."""
    return f"""
        SELECT query_start_time, user_name, full_table_name, query_id, {_UNIQUE_ID_EXPR}
        FROM (SELECT *, full_object_name AS full_table_name FROM {objects})
        WHERE object_domain = 'Table'"""


@Select
def object_access(access_history: str) -> str:
    """Select one row per query and object of any type, with flags for how it was accessed.

    Unlike the table access queries, this includes views, stages and functions, so it supports
    impact analysis for changes to them. Entries with an incomplete qualified name are excluded.
    """
    return f"""
        SELECT query_id, query_start_time, user_name, entry.object_domain, full_object_name,
               bool_or(list = 0) AS is_direct, bool_or(list = 1) AS is_base,
               bool_or(list = 2) AS is_modified
        FROM (SELECT *, {full_name_sql("entry")} AS full_object_name
              FROM {access_history}
              LATERAL VIEW posexplode(array(direct_objects, base_objects, modified_objects))
                  AS list, entries
              LATERAL VIEW explode(entries) AS entry)
        WHERE full_object_name IS NOT NULL
        GROUP BY ALL"""


def table_usage(
    access_history: DataFrame, unused_after: timedelta = timedelta(30)
) -> DataFrame:
    """Return read counts, distinct readers and last read and write times for each table.

    A query that writes to a table does not count as a read of it. ``is_unused`` is true if the
    table was not read within ``unused_after`` of the latest timestamp in the log.
    """
    table_name = F.col("full_table_name")
    start_time = F.col("query_start_time")
    is_write = F.array_contains("written", table_name)
    user_usage_df = (
        access_history.select(
            "query_id",
            "query_start_time",
            "user_name",
            extract_table_names("base_objects").alias("read"),
            extract_table_names("direct_objects").alias("named"),
            extract_table_names("modified_objects").alias("written"),
        )
        .distinct()
        .withColumn("full_table_name", F.explode(F.array_union("read", "written")))
        .groupBy("full_table_name", "user_name")
        .agg(
            F.count_if(~is_write).alias("reads"),
            F.count_if(~is_write & ~F.array_contains("named", table_name)).alias(
                "reads_through_views"
            ),
            F.max(F.when(~is_write, start_time)).alias("last_read_at"),
            F.max(F.when(is_write, start_time)).alias("last_written_at"),
        )
    )
    latest_log_time = access_history.agg(F.max("query_start_time")).scalar()
    is_stale = latest_log_time - F.col("last_read_at") > F.lit(unused_after)
    return (
        user_usage_df.groupBy("full_table_name")
        .agg(
            F.sum("reads").alias("reads"),
            F.sum("reads_through_views").alias("reads_through_views"),
            F.count(F.when(F.col("reads") > 0, F.col("user_name"))).alias("readers"),
            F.max("last_read_at").alias("last_read_at"),
            F.max("last_written_at").alias("last_written_at"),
        )
        .withColumn("is_unused", F.col("last_read_at").isNull() | is_stale)
    )


def weekly_access_estimates(access_history: DataFrame) -> DataFrame:
    """Estimate distinct accesses and users per table and week.

    HLL sketches ignore duplicates, so the log is not deduplicated and only sketches are shuffled.
    """
    return (
        access_history.withColumn(
            "full_table_name", F.explode(extract_table_names("base_objects"))
        )
        .groupBy(
            "full_table_name", first_day("query_start_time", "WEEK").alias("week_start")
        )
        .agg(
            F.max("query_start_time").alias("last_access"),
            F.hll_sketch_estimate(distinct_sketch("query_id")).alias("accesses"),
            F.hll_sketch_estimate(distinct_sketch("user_name")).alias("users"),
        )
    )
