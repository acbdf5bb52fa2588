"""Tests for reading CSV deliveries, seeds and raw tables."""

from __future__ import annotations

import csv
import io
from decimal import Decimal
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from tests.support.compare import assert_rows_equal
from tests.support.rows import at, raw
from tillhouse.schema import SchemaError
from tillhouse.sources.delivery import DATASETS, load_delivery, parse_lines, typed_rows
from tillhouse.sources.seeds import load_seeds, read_seed
from tillhouse.sources.tables import Sources


def delivery(spark, **files: list[str]):
    """Build a DataFrame of CSV lines from files named ``<dataset>`` or ``<dataset>_<suffix>``."""
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "dataset": name.split("_")[0],
            "line_text": text,
        }
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return raw(spark, "csv_lines", *lines)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_writer_output_round_trips(spark, quoting):
    random = Random(1)

    def make_text() -> str | None:
        return (
            "".join(random.choices(',,""\\ aü\U0001f950', k=random.randrange(6)))
            or None
        )

    products = [
        (
            make_text(),
            make_text(),
            make_text(),
            random.choice([None, -5, 0]),
            make_text(),
        )
        for _ in range(300)
    ]
    products.append(("long", '",' * 50_000, None, 1, None))
    buffer = io.StringIO()
    reversed_columns = [row[::-1] for row in (tuple(DATASETS["products"]), *products)]
    csv.writer(buffer, quoting=quoting).writerows(reversed_columns)

    parsed_df = parse_lines(delivery(spark, products=buffer.getvalue().splitlines()))
    assert_rows_equal(
        typed_rows(parsed_df, "products").drop("file_name", "line_no"), products
    )


def test_malformed_lines_are_quarantined_with_location_and_reason(spark, store):
    # These lines are intentionally malformed.
    reasons = {
        '"open,2020-01-01T00:00:00,0.1': "bad_quotes",
        's,5" sign,2020-01-01T00:00:00,0.1': "bad_quotes",
        "s,n,2020-01-01T00:00:00": "wrong_field_count",
        "s,n,2021-02-29T00:00:00,0.1": "bad_opened_at",
        "s,n,,6%": "bad_tax_rate",
    }
    lines_df = delivery(
        spark,
        stores=[
            "id,name,opened_at,tax_rate",
            *reasons,
            "",
            "s, n ,2025-03-09T02:30:00,0.0625",
        ],
        customers=["id,surname", "c,n"],
        customers_none=["name,id"],
    )
    load_delivery(lines_df, store)

    expected = [
        ("stores", n, reason, text)
        for n, (text, reason) in enumerate(reasons.items(), start=2)
    ]
    expected.append(("customers", 2, "bad_header", "c,n"))
    assert_rows_equal(store["rejected"].drop("dataset"), expected)
    accepted = ("stores", 8, "s", " n ", at("2025-03-09 02:30"), Decimal("0.0625"))
    assert_rows_equal(store["stores"], [accepted])
    counts = [("stores", 1, 5), ("customers", 0, 1), ("customers_none", 0, 0)]
    assert_rows_equal(store["files"].drop("dataset"), counts)


def test_load_overwrites_only_selected_datasets(spark, store):
    # The last line of each of the first two files is intentionally malformed.
    item_lines = ["id,order_id,sku", "i1,o,p", "x"]
    first_df = delivery(spark, customers=["id,name", "c1,a", "x"], items=item_lines)
    second_df = delivery(
        spark, customers=["id,name", "c2,b"], items=["id,order_id,sku", "i2,o,p"]
    )
    load_delivery(first_df, store)
    load_delivery(second_df, store, ["customers"])
    assert_rows_equal(store["customers"].select("id"), [("c2",)])
    assert_rows_equal(store["items"].select("id"), [("i1",)])
    assert_rows_equal(
        store["files"].drop("file_name"), [("customers", 1, 0), ("items", 1, 1)]
    )
    assert_rows_equal(store["rejected"].select("dataset"), [("items",)])


def test_seeds_override_raw_tables(spark, store, tmp_path, empty_dir):
    (tmp_path / "raw_products.csv").write_text(
        'name,sku,type,price,description\nmint tea ,T-1,beverage,400,"hot, ""fresh"" "\n'
    )
    (tmp_path / "raw_supplies.csv").write_text(
        "id,name,cost,perishable,sku\nS-1,mint,7,True,T-1\n"
    )
    sources = Sources(spark, empty_dir, load_seeds(str(tmp_path), store))

    sources.verify("raw_supplies")
    assert_rows_equal(
        sources["raw_products"],
        [("T-1", "mint tea ", "beverage", 400, 'hot, "fresh" ')],
    )
    supplies_df = (
        sources["raw_supplies"].filter("loaded_at IS NOT NULL").drop("loaded_at")
    )
    assert_rows_equal(supplies_df, [("S-1", "mint", 7, True, "T-1")])


def test_seed_is_reloaded_only_when_changed(spark, store, tmp_path):
    seed_path = tmp_path / "raw_customers.csv"
    seed_path.write_text("id,name\nc1,Ann\n")
    assert load_seeds(str(tmp_path), store) == load_seeds(str(tmp_path), store)
    seed_path.write_text("id,name\nc1,Anna\n")
    table_paths = load_seeds(str(tmp_path), store)
    assert_rows_equal(
        spark.read.parquet(table_paths["raw_customers"]), [("c1", "Anna")]
    )


def test_seed_with_invalid_header_or_value_is_rejected(spark, store, tmp_path):
    seed_path = tmp_path / "raw_products.csv"
    seed_path.write_text("sku,name,type,price,description\nT-1,tea,beverage,four,\n")
    with pytest.raises(SchemaError, match="has the columns"):
        read_seed(spark, str(seed_path), "stores")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        load_seeds(str(tmp_path), store)
    assert list(store.current()) == []


def test_raw_schema_allows_extra_columns_but_rejects_missing_or_mistyped(
    spark, tmp_path
):
    spark.sql("SELECT 'c' id, 'n' name, 1 extra").write.parquet(
        f"{tmp_path}/raw_customers.parquet"
    )
    spark.sql("SELECT 1 id, 'n' name").write.parquet(f"{tmp_path}/raw_stores.parquet")
    sources = Sources(spark, str(tmp_path))
    sources.verify("raw_customers")
    with pytest.raises(
        SchemaError, match="id is int, declared as string; opened_at is missing"
    ):
        sources.verify("raw_stores")
