from datetime import datetime

import pytest

from ordermill.operators import reports
from ordermill.operators.facts import RESTOCKS_BY_PRODUCT, order_facts, restock_facts
from ordermill.schemas import ORDER_SCHEMA, RESTOCK_SCHEMA
from tests import builders
from tests.comparison import assert_rows

ORDERS = [
    (
        "Ada",
        "Reed",
        "Stapler",
        "Office",
        "Tools",
        2,
        10,
        7.5,
        "Card",
        "Same Day",
        "Courier",
        "2025-05-05T13:10",
    ),
    (
        "Ada",
        "Reed",
        "Stapler",
        "Office",
        "Tools",
        1,
        8,
        6,
        "Card",
        "SAME DAY",
        "Courier",
        "2025-05-05T13:50",
    ),
    (
        "Bo",
        "Lane",
        "Desk",
        "Furniture",
        "Tables",
        1,
        200,
        150,
        "Cash",
        "Standard",
        "Counter",
        "2025-05-06T00:00",
    ),
    (
        "Bo",
        "Reed",
        "Stapler",
        "Tech",
        "Gadgets",
        3,
        20,
        15,
        "Voucher",
        "First",
        "Locker",
        "2025-03-09T02:30",
    ),
    (
        "Cy",
        "Moss",
        "Cable",
        "Tech",
        "Gadgets",
        1,
        0.25,
        0.19,
        "Cash",
        "same day",
        "Courier",
        None,
    ),
    (
        "Ada",
        "Reed",
        "Cable",
        "Tech",
        "Gadgets",
        4,
        0.25,
        0.19,
        "Card",
        None,
        "Locker",
        "2025-05-06T18:30",
    ),
]
RESTOCKS = [
    ("Office", "Tools", "Stapler", 7.5, 200, 2198),
    ("Office", "Tools", "Stapler", None, 201, 2199),
    ("Tech", "Gadgets", "Cable", 0.19, 5, 99),
    ("Furniture", "Tables", "Desk", 150, 3, 100),
    ("Tech", "Gadgets", "Plug", None, 3, None),
    (None, "Tools", "Stapler", 1, 1, 1),
]
EXPECTED = {
    "sales_by_product": [
        ("Cable", 5, 1.25, 0.25),
        ("Desk", 1, 200.0, 200.0),
        ("Stapler", 6, 88.0, 10.0),
    ],
    "orders_over_time": [("2025-03-09", 1), ("2025-05-05", 2), ("2025-05-06", 2)],
    "orders_by_hour": [
        (hour, {0: 1, 2: 1, 13: 2, 18: 1}.get(hour, 0)) for hour in range(24)
    ],
    "sales_heatmap": [
        ("2025-03-09", "Sunday", 2, 1, 60.0),
        ("2025-05-05", "Monday", 13, 2, 28.0),
        ("2025-05-06", "Tuesday", 0, 1, 200.0),
        ("2025-05-06", "Tuesday", 18, 1, 1.0),
    ],
    "revenue_by_day": [
        ("2025-03-09", 60.0),
        ("2025-05-05", 28.0),
        ("2025-05-06", 201.0),
    ],
    "revenue_by_product": [("Cable", 1.25), ("Desk", 200.0), ("Stapler", 88.0)],
    "avg_order_value": [
        ("2025-03-09", 60.0),
        ("2025-05-05", 14.0),
        ("2025-05-06", 100.5),
    ],
    "client_stats": [
        ("Ada", "Reed", 7, 29.0, 3),
        ("Bo", "Lane", 1, 200.0, 1),
        ("Bo", "Reed", 3, 60.0, 1),
        ("Cy", "Moss", 1, 0.25, 0),
    ],
    "profit_by_product_category": [
        ("Furniture", "Tables", "Desk", 150.0, 200.0, 50.0),
        ("Office", "Tools", "Stapler", 21.0, 28.0, 7.0),
        ("Tech", "Gadgets", "Cable", 0.95, 1.25, 0.3),
        ("Tech", "Gadgets", "Stapler", 45.0, 60.0, 15.0),
    ],
    "orders_by_ship_mode": [
        (mode, 1, 20.0)
        for mode in ("First", "SAME DAY", "Same Day", "Standard", "same day")
    ],
    "orders_by_ship_type": [
        ("Courier", 3, 50.0),
        ("Locker", 2, 33.33),
        ("Counter", 1, 16.67),
    ],
    "avg_order_value_by_payment": [("Card", 9.67), ("Voucher", 60.0), ("Cash", 100.12)],
    "top_express_products": [("Stapler", 2), ("Cable", 1)],
    "revenue_by_sub_category": [
        ("Furniture", "Tables", 200.0),
        ("Office", "Tools", 28.0),
        ("Tech", "Gadgets", 61.25),
    ],
    "warehouse_summary": [
        ("Furniture", "Tables", "Desk", 100, 150.0),
        ("Office", "Tools", "Stapler", 4397, 7.5),
        ("Tech", "Gadgets", "Cable", 99, 0.19),
        ("Tech", "Gadgets", "Plug", 0, None),
    ],
    "warehouse_stock": [
        ("Furniture", "Tables", "Desk", 150.0, 100, False),
        ("Office", "Tools", "Stapler", 7.5, 2199, False),
        ("Tech", "Gadgets", "Cable", 0.19, 99, True),
        ("Tech", "Gadgets", "Plug", None, None, False),
    ],
}

parametrize_reports = pytest.mark.parametrize(
    "report", reports.REPORTS, ids=lambda report: report.name
)


@pytest.fixture
def facts(spark, report):
    if report.grain is RESTOCKS_BY_PRODUCT:
        return restock_facts(
            builders.restocks(
                spark, *(dict(zip(RESTOCK_SCHEMA.names, row)) for row in RESTOCKS)
            )
        )
    rows = [
        dict(zip(ORDER_SCHEMA.names, [*row, ts and datetime.fromisoformat(ts)]))
        for *row, ts in ORDERS
    ]
    return order_facts(builders.orders(spark, *rows))


@parametrize_reports
def test_report_from_raw_facts(report, facts):
    assert_rows(report.build(facts), EXPECTED[report.name])


@parametrize_reports
def test_report_from_partial_aggregates(report, facts):
    late_agg, early_agg = (
        report.grain.summarize(facts.where(condition))
        for condition in ("seq > 1", "seq <= 1")
    )
    assert_rows(report.build(late_agg.union(early_agg)), EXPECTED[report.name])


def test_orders_by_hour_returns_all_hours_for_empty_input(spark):
    assert_rows(
        reports.orders_by_hour(order_facts(builders.orders(spark))),
        [(hour, 0) for hour in range(24)],
    )


def test_first_price_skips_nulls_and_all_null_sums_are_zero(spark):
    orders = builders.orders(
        spark,
        {"unit_price": None},
        {"unit_price": 4},
        {"unit_price": 3},
        {"product": "Unpriced", "unit_price": None, "quantity": None},
    )
    assert_rows(
        reports.sales_by_product(order_facts(orders)),
        [("Stapler", 3, 7.0, 4.0), ("Unpriced", 0, 0.0, None)],
    )


def test_revenue_stays_exact_beyond_int64_range(spark):
    large_order = {"unit_price": "9999999999.99", "quantity": 2**62}
    orders = builders.orders(
        spark, large_order, {"unit_price": 0.01}, large_order | {"quantity": -(2**62)}
    )
    assert_rows(reports.revenue_by_product(order_facts(orders)), [("Stapler", 0.01)])


def test_top_express_products_breaks_ties_by_name_and_does_not_trim_ship_mode(spark):
    names = [*"lkjihgfedcb", "Z"]
    orders = builders.orders(
        spark,
        *({"product": name} for name in names),
        {"product": "A", "ship_mode": " Same Day"}
    )
    assert_rows(
        reports.top_express_products(order_facts(orders)),
        [(name, 1) for name in sorted(names)[:10]],
    )
