"""Query history deduplication, and build runs derived from the build tool's query tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import DAY, from_micros, to_micros
from tillhouse.functions.logs import tool_tag_sql
from tillhouse.functions.select import Select
from tillhouse.operators.running import running_max

FAILED = "FAIL"
SUCCEEDED = "SUCCESS"


def once(query_history: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``query_id`` and the given columns, deduplicated to one row per query.

    Overlapping extracts produce exact duplicates, so only the selected columns need to be shuffled.
    """
    return query_history.select("query_id", *columns).distinct()


@Select
def tool_queries(query_history: str) -> str:
    """Select the queries issued by the build tool, with the node each one was building."""
    return f"""
        SELECT DISTINCT node_name, node_resource_type, node_materialized, project_name,
               start_time, end_time, warehouse_name, user_name, total_elapsed_time, bytes_scanned,
               credits_used_cloud_services, query_id
        FROM {query_history} LATERAL VIEW inline({tool_tag_sql("query_tag")}) tag"""


def build_runs(query_history: DataFrame) -> DataFrame:
    """Return one row per project and build run, with its time range, failures and slowest node.

    For a failed run, ``recovered_at`` is the earliest end of any successful run started after it.
    """
    execution_cols = [
        "start_time",
        "end_time",
        "execution_status",
        "total_elapsed_time",
    ]
    tagged_queries = query_history.select(
        "query_id", *execution_cols, F.inline(F.expr(tool_tag_sql("query_tag")))
    )
    slowest_first = F.struct(-F.col("total_elapsed_time"), "query_id", "node_name")
    runs = (
        once(tagged_queries, "project_name", "run_id", "node_name", *execution_cols)
        .dropna(subset=["project_name", "run_id"])
        .groupBy("project_name", "run_id")
        .agg(
            F.min("start_time").alias("started_at"),
            F.max("end_time").alias("ended_at"),
            F.count("*").alias("statements"),
            F.count_if(F.col("execution_status") == FAILED).alias("failed_statements"),
            F.min(slowest_first)["node_name"].alias("slowest_node"),
        )
    )

    # Negate both timestamps so that a running maximum finds the earliest end among later runs.
    is_successful = F.col("failed_statements") == 0
    runs_with_next_success = running_max(
        runs,
        ["project_name"],
        position=-to_micros("started_at"),
        value=F.when(is_successful, -to_micros("ended_at")),
        name="next_clean_end",
        strictly_before=True,
        bucket=DAY,
    )
    recovered_at = F.when(~is_successful, from_micros(-F.col("next_clean_end")))
    return runs_with_next_success.select(
        *runs.columns, recovered_at.alias("recovered_at")
    )
