"""Test column expressions against hand-computed expected values."""

from __future__ import annotations

import hashlib
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support.rows import at, create_df
from tillhouse.functions import clock
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.logs import normalise_statement, tool_tag_sql
from tillhouse.functions.money import cents_to_dollars, in_thousands, margin_percent


def evaluate_expression(spark, data_type: str, values, expression) -> dict:
    """Evaluate the expression on a column named ``value`` and map each input to its result."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


def test_cents_to_dollars_is_exact(spark):
    expected = {
        1105: Decimal("11.05"),
        -5: Decimal("-0.05"),
        9_999_999_999_999_999: Decimal("99999999999999.99"),
        None: None,
    }
    assert (
        evaluate_expression(spark, "bigint", expected, cents_to_dollars("value"))
        == expected
    )


def test_in_thousands_rounds_half_away_from_zero_and_avoids_negative_zero(spark):
    expected = {
        Decimal("1234567.00"): "$1,234.57 K",
        Decimal("25.00"): "$0.03 K",
        Decimal("-25.00"): "-$0.03 K",
        Decimal("-4.99"): "$0.00 K",
        None: None,
    }
    assert (
        evaluate_expression(
            spark, "decimal(26,2)", expected, in_thousands(F.col("value"))
        )
        == expected
    )


def test_margin_is_zero_without_positive_revenue(spark):
    df = create_df(
        spark,
        "profit int, revenue int",
        [(1, 4), (-6, 4), (1, 0), (1, -4), (None, None)],
    )
    margins = df.select(margin_percent("profit", "revenue")).collect()
    assert [margin for (margin,) in margins] == [25, -150, 0, 0, 0]


def test_surrogate_keys_distinguish_null_from_empty_and_depend_on_column_order(spark):
    df = create_df(spark, "a string, b string", [(None, "å"), ("", "å"), ("å", None)])
    keys = [key for (key,) in df.select(surrogate_key("a", "b")).collect()]
    hash_inputs = ["_null_-å", "-å", "å-_null_"]
    assert keys == [hashlib.md5(text.encode()).hexdigest() for text in hash_inputs]


def test_grain_truncation_preserves_timestamps_in_session_dst_gap(spark):
    dst_gap_time = at("2025-03-09 02:34:56.789")
    df = create_df(spark, "time timestamp_ntz", [(dst_gap_time,)])
    timestamps_df = df.select(
        *[clock.first_moment("time", grain) for grain in clock.TIME_GRAINS]
    )
    dates_df = df.select(
        *[clock.first_day("time", grain) for grain in ("QUARTER", "YEAR")]
    )
    starts = [
        "2025-03-09 02:34",
        "2025-03-09 02:00",
        "2025-03-09",
        "2025-03-03",
        "2025-03-01",
    ]
    assert list(timestamps_df.first()) == [dst_gap_time, *map(at, starts)]
    assert list(dates_df.first()) == [date(2025, 1, 1)] * 2


def test_timestamps_round_trip_through_microseconds(spark):
    timestamps = [
        at("1969-12-31 23:59:59.999999"),
        at("2025-03-09 02:30"),
        at("9999-12-31 23:59"),
    ]
    round_trip = clock.from_micros(clock.to_micros("value"))
    assert evaluate_expression(spark, "timestamp_ntz", timestamps, round_trip) == {
        ts: ts for ts in timestamps
    }


def test_tool_tag_requires_valid_json_object_with_matching_app(spark):
    # These tags are synthetic, and most are intentionally malformed.
    expected = {
        ' {"app" : "transformer", "node_name": "a"}\n': ["a"],
        '{"app":"transfor\\u006der","node_name":"b"}': ["b"],
        '{"app":"transformer","node_name":5}': [None],
        '{"app":"transformer","node_name":"a"': [],
        '{"app":"transformer"} trailing': [],
        '{"app":"transformer"},{"app":"transformer"}': [],
        '[{"app":"transformer"}]': [],
        '{"meta":{"app":"transformer"}}': [],
        "{'app':'transformer'}": [],
        "transformer": [],
        None: [],
    }
    node_names = F.expr(tool_tag_sql("value"))["node_name"]
    assert evaluate_expression(spark, "string", expected, node_names) == expected


def test_normalise_statement_ignores_literals_comments_case_and_whitespace(spark):
    long_list = ", ".join(map(str, range(20_000)))
    expected = {
        "SELECT a1  FROM db_01.t\n WHERE x = 4.5": "select a1 from db_01.t where x = ?",
        "select 'it''s -- fine' /* don't\n*/ from t -- it's": "select ? from t",
        f"select * from t where k in ({long_list}) and z": "select * from t where k in ( ? ) and z",
        "select * from t where k in ('a') and z": "select * from t where k in ( ? ) and z",
        None: None,
        'select "a--b" from T1': 'select "a--b" from t1',
        'SELECT "Orders" FROM "orders"': 'select "Orders" from "orders"',
        """SELECT `It's 5`, "(- ?" FROM t""": """select `It's 5` , "(- ?" from t""",
        "select a -5, trueish from t": "select a - ? , trueish from t",
        "select f(-1, +2.e3, FALSE)": "select f ( ? )",
    }
    literals = [
        "5",
        "-5",
        ".5",
        "1e5",
        "1E-5",
        "0x1F",
        "true",
        r"'O\'Neil'",
        "'Ann'",
        "$$it's\n$$",
    ]
    expected |= {
        f"where x={literal} and y": "where x = ? and y" for literal in literals
    }
    assert (
        evaluate_expression(
            spark, "string", expected, normalise_statement(F.col("value"))
        )
        == expected
    )
