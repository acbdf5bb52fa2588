"""Small synthetic raw tables that consist mostly of edge cases.

Values are sampled from small pools so that nulls, duplicates, ties and boundary values are common.
Log timestamps cluster around the start of daylight saving time in New York.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.support.rows import at

SKUS = ["p1", "p2", "p3", "p4", "p5", "p6", "ü", "\U0001f950", "～"]

# A mix of valid and intentionally malformed query tags.
TAGS = [
    None,
    "",
    "month end",
    '["transformer"]',
    '[{"app":"transformer"}]',
    '{"app":"Transformer"}',
    '{"owner":{"app":"transformer"}}',
    '{"app":"transformer","project_name":"cut',
    '{"app":"transformer"} and more',
    '{"app":"transformer"}]',
    "{'app':'transformer'}",
    '{"app":"transfor\\u006der","node_name":"escaped"}',
    ' { "app" : "transformer", "node_name": 5, "project_name": null } ',
]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        **_generate_shop_tables(rng),
        **_generate_log_tables(rng),
        "csv_lines": _generate_csv_lines(),
    }


def _random_rows(rng: Random, count: int, **value_pools: list) -> list[dict]:
    return [
        {column: rng.choice(pool) for column, pool in value_pools.items()}
        for _ in range(count)
    ]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_shop_tables(rng: Random) -> dict[str, list[dict]]:
    names = [None, "", "Ann", "Ann ", "ANN", "Åsa"]
    cents = [None, 0, -505, 7, 500, 500, 1000, 1500, 123_456_789]
    load_times = [
        at("2024-01-05 10:00"),
        at("2024-06-24 00:00"),
        at("2024-07-01 00:00"),
        at("2024-07-01 01:00"),
        at("2025-01-01 00:00"),
        at("2025-03-09 02:00"),
    ]
    event_times = [
        None,
        at("2024-01-05 23:59:59.999999"),
        at("2024-07-01"),
        at("2025-03-09 02:30"),
    ]
    order_ids = [None, *(f"o{n}" for n in range(30))]
    products = _random_rows(
        rng,
        len(SKUS),
        name=names,
        type=[
            None,
            "sandwich",
            "sandwich",
            "beverage",
            "beverage",
            "Beverage",
            "sandwich ",
        ],
        price=cents,
        description=names,
    )
    supplies = _random_rows(
        rng,
        60,
        id=[None, "", "s1", "s2"],
        name=names,
        cost=[None, 7, 7, 9, 2000],
        perishable=[None, True, False],
        sku=[None, "gone", *SKUS[:5]],
        loaded_at=[*load_times, at("2024-07-01 00:20"), at("2024-07-01 00:40")],
    )
    orders = _random_rows(
        rng,
        60,
        id=order_ids,
        store_id=[None, "gone", "l0", "l0", "l1", "l2"],
        customer=[None, "gone", "", "c1", "c1", "c2", "c3", "c4"],
        subtotal=cents,
        tax_paid=[None, 0, 500, 500],
        order_total=cents,
        ordered_at=[
            *event_times,
            at("2024-07-08 12:00"),
            at("2025-06-01 08:00"),
            at("2025-06-04 08:00"),
        ],
        loaded_at=load_times,
    )
    items = _random_rows(
        rng,
        200,
        id=[None, *(f"i{n}" for n in range(90))],
        order_id=[*order_ids, *["o1"] * 15, "gone"],
        sku=[None, "P1", *SKUS],
        loaded_at=load_times,
    )
    tax_rates = [None, Decimal("0.0625"), Decimal("0.04")]
    stores = _random_rows(rng, 4, name=names, opened_at=event_times, tax_rate=tax_rates)
    return {
        "raw_customers": [
            {"id": c, "name": rng.choice(names)} for c in ("", "c1", "c2", "c3")
        ],
        "raw_stores": [{**store, "id": f"l{n}"} for n, store in enumerate(stores)],
        "raw_products": [
            {**p, "sku": sku} for p, sku in zip(products, SKUS, strict=True)
        ],
        "raw_supplies": _with_duplicates(rng, supplies),
        "raw_orders": _with_duplicates(rng, orders),
        "raw_items": _with_duplicates(rng, items),
    }


def _generate_log_tables(rng: Random) -> dict[str, list[dict]]:
    base_time = at("2025-03-08 22:00")
    start_times = [base_time + timedelta(minutes=15 * n) for n in range(24)]
    start_times += [base_time + timedelta(days=30, minutes=n) for n in (0, 30, 61)]
    start_times += [base_time + timedelta(hours=2, microseconds=-1)]
    transformer_tags = [
        f'{{"app":"transformer","project_name":"{project}","run_id":"r{run}",'
        f'"node_name":"n{node}","node_resource_type":"model","materialized":"table"}}'
        for project in "ab"
        for run in range(12)
        for node in range(2)
    ]
    queries = _random_rows(
        rng,
        160,
        start_time=start_times,
        user_name=[None, "", "u1", "U1", *(f"u{n}" for n in range(2, 9))],
        warehouse_id=[None, "w1", "w1", "w1", "w2", "w3"],
        warehouse_name=[None, "main", "main", "main", "main"],
        warehouse_size=[None, "Small", "Small", "Small", "Large"],
        warehouse_type=[None, "STANDARD", "HIGH-MEMORY"],
        query_type=[None, "SELECT", "MERGE"],
        execution_status=[
            None,
            "SUCCESS",
            "SUCCESS",
            "SUCCESS",
            "SUCCESS",
            "FAIL",
            "fail",
        ],
        total_elapsed_time=[0, 5, 900_000],
        bytes_scanned=[None, 0, 1 << 40],
        credits_used_cloud_services=[None, Decimal("0.000000001"), Decimal("2.5")],
        query_tag=TAGS * 3 + transformer_tags,
        query_text=[None, "select 1"],
        logged_at=[
            at("2025-04-30 23:59"),
            at("2025-05-01"),
            at("2025-06-01"),
            at("2025-06-20"),
        ],
    )
    for query_index, query in enumerate(queries):
        duration_minutes = rng.choice([-5, 0, 1e-6 / 60, 7, 15, 15, 30, 60, 200])
        query["query_id"] = f"q{query_index}"
        query["end_time"] = query["start_time"] + timedelta(minutes=duration_minutes)

    def generate_objects(object_ids: range | list[int]) -> list | None:
        entries = _random_rows(
            rng,
            rng.choice([0, 1, 1, 2]),
            object_domain=[*["Table"] * 12, "Secure view", "table", None],
            database_name=[*["D"] * 15, None],
            schema_name=["S"],
            object_name=[f"T{n}" for n in object_ids],
        )
        return rng.choice(
            [entries, entries, entries, entries * 2, [*entries, None], None]
        )

    accesses = []
    for query_index in range(20, 180):
        level = rng.randrange(16)
        accesses.append(
            {
                "query_id": f"q{query_index}",
                "query_start_time": rng.choice(start_times),
                "user_name": rng.choice([None, "", "u1", "U1"]),
                "direct_objects": generate_objects(range(level, level + 2)),
                "base_objects": generate_objects(
                    [level, 15] if level == 12 else range(level, level + 2)
                ),
                "modified_objects": generate_objects(range(level + 1, level + 3)),
            }
        )

    services = ["Compute", "Compute", "Compute", "Cloud Services", "Storage", "compute"]
    readings = _random_rows(
        rng,
        80,
        start_time=[
            *start_times,
            base_time + timedelta(hours=20),
            base_time + timedelta(days=3),
        ],
        service=services,
        storage_type=[None, "Stage"],
        warehouse_id=[None, "w1", "w1", "w2", "w4"],
        warehouse_name=[None, "main"],
        database_name=[None, "D"],
        usage_amount=[None, Decimal("0.000000001"), Decimal("1.5"), Decimal("400")],
        cloud_services_adjustment=[None, None, Decimal("-0.25")],
    )
    rates = _random_rows(
        rng,
        16,
        rate_date=[date(2025, 3, 9), date(2025, 3, 10), date(2025, 3, 20)],
        service=services[:-1],
        usage_unit=["Credits", "TB"],
        currency=["USD", "USD", "EUR"],
        usage_rate=[None, Decimal("2.5"), Decimal("0.000001"), Decimal("3")],
    )
    return {
        "query_history": _with_duplicates(rng, queries),
        "access_history": _with_duplicates(rng, accesses),
        "usage_metering": _with_duplicates(
            rng, [{**reading, "reading_id": n} for n, reading in enumerate(readings)]
        ),
        "metering_feed": _with_duplicates(
            rng,
            [
                {
                    **reading,
                    "reading_id": n % 30,
                    "loaded_at": at("2025-04-01") + timedelta(n),
                }
                for n, reading in enumerate(readings)
            ],
        ),
        "rate_sheet": [
            {**rate, "published_at": base_time + timedelta(weeks=n)}
            for n, rate in enumerate(rates)
        ],
        "warehouse_sizes": [
            {
                "warehouse_size": "Small",
                "warehouse_type": "STANDARD",
                "credits_per_hour": 1.6,
            },
            {
                "warehouse_size": "Large",
                "warehouse_type": "STANDARD",
                "credits_per_hour": 6.4,
            },
            {
                "warehouse_size": "Large",
                "warehouse_type": "HIGH-MEMORY",
                "credits_per_hour": 10.4,
            },
        ],
    }


def _generate_csv_lines() -> list[dict]:
    # Many of these lines are intentionally malformed.
    lines_by_file = {
        "products/1": [
            "sku,name,type,price,description",
            'p1,"a, ""b"" ",sandwich,100,',
            'p1,"",beverage,-0,"x"',
            "new,n,,007, ",
            ",nameless,,1,",
            'p2,5" roll,,1,',
            'p2,"open,,1,',
            'p2,"a"b,,1,',
            "p2,a,b,1.0,c",
            "p2,a,b,1234567890123456,c",
            "p2,a,b,1",
            "",
        ],
        "products/2": [
            '"price",sku,description,type,name',
            "5,new,,,",
            "6,p3,d,t,n",
            "6,p3,d,t,n",
        ],
        "products/3": ["sku,name,type,price,price", "p4,a,b,1,1"],
        "customers/1": ["id,name", "c1,again", ",none", ",none", " "],
        "customers/2": ["name,id"],
        "customers/3": ["", "c9,headless"],
        "stores/1": [
            "id,name,opened_at,tax_rate",
            "l7,a,2025-03-09T02:30:00,99.9999",
            "l8,a,,100",
            "l8,a,,.5",
            "l8,a,,0.12345",
        ],
        "supplies/1": [
            "sku,perishable,cost,name,id",
            "p1,TRUE,1,n,s",
            "p1,yes,1,n,s",
            "p1,,٣,n,s",
        ],
        "orders/1": [
            "id,store_id,customer,subtotal,tax_paid,order_total,ordered_at",
            "o1,,,1,2,3,2025-03-09T02:30:00",
            'o1,,,"1",2,3,2024-02-29T23:59:59',
            "o1,,,1,2,3,2025-02-29T00:00:00",
            "o1,,,1,2,3,2025-01-01T24:00:00",
            "o1,,,1,2,3,2025-01-01T23:59:60",
            "o1,,,1,2,3,2025-01-01 00:00:00",
            "o1,,, 1,2,3,",
            ",,,,,,",
        ],
        "items/1": ["id,name", "i1,a"],
    }
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "dataset": file_name.split("/")[0],
            "line_text": text,
        }
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
