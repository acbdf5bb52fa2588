"""Tests for the metric layer, comparing each request with a reference SQL query."""

from __future__ import annotations

import duckdb
import pytest

from tests.support.compare import assert_rows_equal
from tillhouse.metrics.answer import compute_metrics
from tillhouse.metrics.catalog import MODELS, get_dimensions
from tillhouse.metrics.request import MetricRequest, RequestError
from tillhouse.plans.columns import COLUMNS
from tillhouse.plans.live import load_live_relations

AGGREGATES = {
    "sum": "sum({})",
    "average": "avg({})",
    "count": "count({})",
    "count_distinct": "count(DISTINCT {})",
    "min": "min({})",
    "max": "max({})",
}


def is_filled(column):
    return column.isNotNull()


REQUESTS = {
    "no dimensions": MetricRequest(
        "fct_orders", ["total_orders", "fct_order_items.item_rows"]
    ),
    "distinct count at several grains": MetricRequest(
        "stg_orders",
        ["total_order_count"],
        ["customer_id"],
        "ordered_at",
        ["YEAR", "DAY"],
    ),
    "metrics of a dimension count each of its rows once": MetricRequest(
        "fct_order_items",
        [
            "total_revenue",
            "dim_products.total_product_price",
            "dim_locations.avg_tax_rate",
        ],
        ["dim_customers.customer_name"],
        "order_date",
        ["WEEK", "QUARTER"],
    ),
    "only metrics of a related table": MetricRequest(
        "fct_order_items", ["dim_products.avg_supply_cost"], ["location_id"]
    ),
    "time of a related table": MetricRequest(
        "fct_orders", ["avg_profit"], [], "dim_locations.opened_date", ["MONTH", "YEAR"]
    ),
    "time and dimension of the many side": MetricRequest(
        "fct_orders",
        ["total_revenue", "last_order_date", "fct_order_items.total_revenue"],
        ["fct_order_items.product_type", "dim_locations.location_name"],
        "fct_order_items.order_date",
        ["DAY", "YEAR"],
    ),
    "dimension of the many side with own time": MetricRequest(
        "fct_orders",
        ["total_tax"],
        ["fct_order_items.unit_price"],
        "order_date",
        ["DAY", "YEAR"],
    ),
    "filters on both sides": MetricRequest(
        "fct_orders",
        ["total_orders", "avg_tax"],
        ["customer_id"],
        filters={"order_date": is_filled, "fct_order_items.product_name": is_filled},
    ),
    "filter on a dimension": MetricRequest(
        "fct_order_items",
        ["avg_unit_price"],
        filters={"dim_customers.customer_name": is_filled},
    ),
    "grains finer than a day": MetricRequest(
        "monitoring_tool_queries",
        ["avg_bytes_scanned"],
        ["user_name"],
        "end_time",
        ["HOUR", "DAY"],
    ),
}


def build_reference_sql(request: MetricRequest) -> str:
    """Build SQL that joins all tables and aggregates each metric over its table's distinct rows."""

    def qualify(field) -> str:
        return f"{field.relation}.{field.name}"

    def build_metric_sql(field) -> str:
        aggregate = AGGREGATES[field.metric.kind].format(field.metric.column)
        return f"(SELECT {aggregate} FROM {field.relation} WHERE rowid IN ids_{field.relation})"

    joins = " ".join(
        f"LEFT JOIN {name} ON {name}.{join.key} = {request.relation}.{join.key}"
        for name, join in request.joins.items()
    )
    predicate = " AND ".join(
        ["true", *[f"{qualify(f)} IS NOT NULL" for f, _ in request.filters]]
    )
    row_ids = [
        f"list({name}.rowid) AS ids_{name}"
        for name in (request.relation, *request.joins)
    ]
    statements = []
    for grain in request.grains or [None]:
        group_exprs = [qualify(field) for field in request.dimensions]
        if grain:
            time_type = request.time.type_of(request.time.name).removesuffix("_ntz")
            group_exprs[:0] = [
                f"'{grain}'",
                f"date_trunc('{grain}', {qualify(request.time)})::{time_type}",
            ]
        aliases = [f"group_{i}" for i in range(len(group_exprs))]
        aliased_exprs = [
            f"{expr} AS {alias}"
            for expr, alias in zip(group_exprs, aliases, strict=True)
        ]
        statements.append(
            f"""SELECT {", ".join([*aliases, *map(build_metric_sql, request.metrics)])}
                FROM (SELECT {", ".join(aliased_exprs + row_ids)}
                      FROM {request.relation} {joins} WHERE {predicate} GROUP BY ALL)"""
        )
    return " UNION ALL ".join(statements)


@pytest.fixture(scope="module")
def relations(spark, awkward_dir):
    return load_live_relations(spark, awkward_dir, reused=COLUMNS)


@pytest.mark.parametrize("asked", REQUESTS.values(), ids=REQUESTS)
def test_metrics_count_each_row_once_per_group(relations, asked):
    connection = duckdb.connect()
    for name in (asked.relation, *asked.joins):
        connection.register("handed_over", relations[name].toArrow())
        connection.execute(f"CREATE TABLE {name} AS SELECT * FROM handed_over")
    expected = connection.sql(build_reference_sql(asked)).fetchall()
    assert expected
    assert_rows_equal(compute_metrics(asked, relations), expected)


def test_conflicting_metric_name_is_prefixed_with_table_name(relations):
    request = MetricRequest(
        "fct_orders", ["fct_order_items.total_revenue", "total_revenue"]
    )
    assert compute_metrics(request, relations).columns == [
        "fct_order_items_total_revenue",
        "total_revenue",
    ]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (("orders", ["total_orders"]), "not a declared relation"),
        (("fct_orders", []), "at least one metric"),
        (("fct_orders", ["total_sales"]), "not a declared metric of fct_orders"),
        (("fct_orders", ["total_tax", "total_tax"]), "requested twice"),
        (("fct_orders", ["total_tax"], ["weather"]), "not a declared dimension"),
        (
            ("fct_orders", ["total_tax"], ["dim_products.product_type"]),
            "related to fct_orders",
        ),
        (("fct_orders", ["total_tax"], [], "order_date"), "given together"),
        (
            ("fct_orders", ["total_tax"], [], "order_date", ["HOUR"]),
            "not a declared grain",
        ),
        (
            ("fct_orders", ["total_tax"], [], "order_id", ["DAY"]),
            "not a declared grain",
        ),
    ],
)
def test_invalid_request_is_rejected_before_reading_data(arguments, complaint):
    with pytest.raises(RequestError, match=complaint):
        MetricRequest(*arguments)


@pytest.mark.parametrize("relation", MODELS)
def test_catalog_references_only_published_columns(relation):
    assert {metric.column for metric in MODELS[relation].metrics.values()} <= set(
        COLUMNS[relation]
    )
    for related, join in MODELS[relation].joins.items():
        assert join.key in get_dimensions(relation) and join.key in get_dimensions(
            related
        )
