"""Test ties, boundary values and null sums in the analytics on small inputs with hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from ordermill.analytics import audits, clients, inventory, products, revenue
from ordermill.analytics.turnover import inventory_turnover
from ordermill.models.elasticity import price_elasticity
from ordermill.operators.messages import valid_orders
from ordermill.schemas import MESSAGE_SCHEMA
from ordermill.streaming.sales import SlidingDemand
from tests import builders
from tests.builders import NOON, payload
from tests.comparison import assert_rows

MONDAY = datetime(2025, 1, 6)


def order_on_day(day_offset: float, **fields) -> dict:
    return {"order_datetime": MONDAY + timedelta(days=day_offset), **fields}


def date_at_offset(day_offset: int) -> date:
    return MONDAY.date() + timedelta(days=day_offset)


def events(spark, *payloads: str, extra=()):
    return valid_orders(builders.build_messages(spark, *payloads), *extra)


def test_rollup_margin_is_null_without_revenue(spark):
    orders = builders.orders(
        spark,
        {"quantity": 2},
        {"product": "Free", "unit_price": None},
        {"sub_category": None},
    )
    totals = [(depth, None, 2, 20.0, -2.5, -0.125) for depth in range(3)]
    expected = [
        (3, "Stapler", 1, 20.0, 5.0, 0.25),
        (3, "Free", 1, 0.0, -7.5, None),
        *totals,
    ]
    assert_rows(
        revenue.revenue_rollup(orders).drop("category", "sub_category"), expected
    )


def test_week_ends_on_sunday_and_growth_requires_previous_week(spark):
    orders = builders.orders(
        spark,
        order_on_day(6.99),
        order_on_day(7, quantity=3),
        order_on_day(7, category="Garden"),
        order_on_day(21, unit_price=None),
    )
    assert_rows(
        revenue.weekly_category_trend(orders),
        [
            ("Office", date_at_offset(0), 10.0, 1.0, 0.0, None),
            ("Office", date_at_offset(7), 30.0, 0.75, 10.0, 2.0),
            ("Garden", date_at_offset(7), 10.0, 0.25, 0.0, None),
            ("Office", date_at_offset(21), 0.0, None, 0.0, None),
        ],
    )


def test_moving_average_zero_fills_missing_days_in_seven_day_window(spark):
    orders = builders.orders(
        spark, order_on_day(0, quantity=42), order_on_day(7, quantity=7)
    )
    zero_revenue_days = [
        (date_at_offset(offset), 0.0, 420 / (offset + 1), 420.0)
        for offset in range(1, 7)
    ]
    expected = [
        (date_at_offset(0), 420.0, 420.0, 420.0),
        *zero_revenue_days,
        (date_at_offset(7), 70.0, 10.0, 490.0),
    ]
    assert_rows(revenue.revenue_moving_average(orders).drop("category"), expected)


def test_revenue_exactly_at_deviation_threshold_is_not_anomalous(spark):
    prices = [14.99, 19, 19, 20, 21, 21, 25]
    orders = builders.orders(
        spark,
        *(order_on_day(7 * week, unit_price=price) for week, price in enumerate(prices))
    )
    expected = [(float(price), 20.0, 1.0, price == 14.99) for price in prices]
    assert_rows(
        revenue.daily_revenue_anomalies(orders).drop("category", "order_date"), expected
    )


def test_checkout_mix_counts_distinct_clients_excluding_incomplete_names(spark):
    cash_order = {"method_of_payment": "Cash", "unit_price": None}
    mix = revenue.checkout_mix(
        builders.orders(
            spark,
            {},
            {"last_name": None, "quantity": 2},
            cash_order,
            {"ship_type": None},
        )
    )
    by_payment = [("Card", 2, 1, 15.0), ("Cash", 1, 1, None), (None, 3, 1, 15.0)]
    assert_rows(mix.drop("ship_mode", "ship_type"), by_payment * 4)


def test_shipping_price_is_off_tariff_only_when_non_null_and_mismatched(spark):
    payloads = [
        payload(ship_mode_price=15, ship_type_price=4),
        payload(ship_mode_price=15.01),
        payload(ship_mode_price="9"),
    ]
    orders = events(
        spark,
        *payloads,
        payload(ship_type="Drone"),
        extra=["ship_mode_price", "ship_type_price"]
    )
    expected = [
        ("Same Day", "Courier", 3, 30.0, 34.01, 57.0, 1),
        ("Same Day", "Drone", 1, 10.0, 0.0, None, None),
    ]
    assert_rows(revenue.shipping_revenue(orders, builders.tariffs(spark)), expected)


def test_trending_products_break_ties_by_name_and_require_growth(spark):
    orders = builders.orders(
        spark,
        *(order_on_day(0, product=name) for name in "kjihgfedcba"),
        order_on_day(7, product="a"),
        order_on_day(7, product="k", quantity=3)
    )
    first_week = [
        (date_at_offset(0), position, name, 1, 0, 1)
        for position, name in enumerate("abcdefghij", 1)
    ]
    assert_rows(
        products.trending_products(orders),
        [*first_week, (date_at_offset(7), 1, "k", 3, 1, 2)],
    )


def test_top_five_products_include_losses_and_break_ties_by_name(spark):
    orders = builders.orders(
        spark,
        {"product": "z"},
        *({"product": name, "unit_price": None} for name in "edcba")
    )
    losses = [(position, name, 0.0, -7.5) for position, name in enumerate("abcd", 2)]
    assert_rows(
        products.top_products_per_sub_category(orders).drop("category", "sub_category"),
        [(1, "z", 10.0, 2.5), *losses],
    )


def test_next_abc_class_starts_after_exactly_80_or_95_percent(spark):
    prices = {"b": 40, "a": 40, "c": 15, "d": 5, "e": 0}
    classes = products.product_abc_classes(
        builders.orders(
            spark,
            *({"product": name, "unit_price": price} for name, price in prices.items())
        )
    )
    expected = [
        ("a", 1, 0.4, "A"),
        ("b", 2, 0.8, "A"),
        ("c", 3, 0.95, "B"),
        ("d", 4, 1.0, "C"),
    ]
    assert_rows(
        classes.select("product", "position", "cumulative_share", "abc_class"), expected
    )


def test_price_history_starts_new_period_for_reverted_price_and_ignores_nulls(spark):
    orders = builders.orders(
        spark, {}, {"unit_price": None}, {}, {"unit_price": 9, "quantity": None}, {}
    )
    sale_price, base_price = Decimal(9), Decimal(10)
    expected = [
        (1, 4, base_price, None, 2, 2),
        (4, 5, sale_price, base_price, 1, 0),
        (5, None, base_price, sale_price, 1, 1),
    ]
    assert_rows(
        products.product_price_history(orders).drop(
            "category", "sub_category", "product"
        ),
        expected,
    )


def test_tied_clients_get_equal_rfm_scores(spark):
    other_orders = (
        order_on_day(0, first_name="Bo"),
        order_on_day(0, first_name="Cy"),
        order_on_day(3, first_name="Di", unit_price=None),
    )
    assert_rows(
        clients.client_rfm_scores(
            builders.orders(spark, order_on_day(0), order_on_day(5), *other_orders)
        ).drop("last_name"),
        [
            ("Ada", 0, 2, 20.0, 4, 4, 4),
            ("Bo", 5, 1, 10.0, 1, 1, 2),
            ("Cy", 5, 1, 10.0, 1, 1, 2),
            ("Di", 2, 1, 0.0, 3, 1, 1),
        ],
    )


def test_cohorts_use_earliest_order_and_calendar_months(spark):
    orders = builders.orders(
        spark,
        order_on_day(-5, unit_price=None),
        order_on_day(-5, quantity=None),
        order_on_day(-5.01),
        order_on_day(-30, first_name="Bo"),
    )
    expected = [
        (date(2024, 12, 1), 0, 2, 2, 1.0, 20.0),
        (date(2024, 12, 1), 1, 1, 2, 0.5, 0.0),
    ]
    assert_rows(clients.client_cohort_retention(orders), expected)


def test_days_of_cover_uses_28_day_lookback(spark):
    catalog = builders.catalog(
        spark,
        {"warehouse_quantity": 210},
        {"product": "Low", "warehouse_quantity": 3},
        {"product": "Idle"},
    )
    orders = builders.orders(
        spark,
        order_on_day(0.99, quantity=99),
        order_on_day(1, quantity=7),
        order_on_day(28, quantity=-1),
        order_on_day(28, product="Low"),
    )
    expected = [
        ("Stapler", 210, 7, 840.0, 40.0),
        ("Low", 3, 1, 84.0, 0.0),
        ("Idle", 200, 0, None, None),
    ]
    assert_rows(
        inventory.stock_days_of_cover(catalog, orders).drop("category", "sub_category"),
        expected,
    )


def test_dead_stock_threshold_is_exactly_90_days(spark):
    catalog = builders.catalog(
        spark,
        {},
        {"product": "Alive"},
        {"product": "Unsold", "production_price": None},
        {
            "product": "Gone",
            "warehouse_quantity": 0,
        },
    )
    orders = builders.orders(
        spark,
        order_on_day(0.99),
        order_on_day(1, product="Alive"),
        order_on_day(90, quantity=-1),
    )
    expected = [
        ("Stapler", 200, date_at_offset(0), 90, 1500.0),
        ("Unsold", 200, None, None, None),
    ]
    assert_rows(
        inventory.dead_stock(catalog, orders).drop("category", "sub_category"), expected
    )


def _build_small_ledger_inputs(spark):
    other_products = {"product": "Untouched", "production_price": None}, {
        "product": "Uncounted",
        "warehouse_quantity": None,
    }
    requests = builders.requests(
        spark, {"quantity": 2}, {"quantity": 3}, {"product": "Uncounted"}
    )
    return (
        requests,
        builders.catalog(spark, {"warehouse_quantity": 6}, *other_products),
        builders.tariffs(spark),
    )


def test_roll_forward_includes_products_without_orders_and_skips_nulls(spark):
    assert_rows(
        inventory.inventory_roll_forward(*_build_small_ledger_inputs(spark)),
        [("Office", "Tools", 206, 2, 2000, 2204, 15000.0, 15030.0)],
    )


def test_backtest_does_not_restock_when_stock_equals_reorder_point(spark):
    assert_rows(
        inventory.reorder_policy_backtest(*_build_small_ledger_inputs(spark)).drop(
            "category"
        ),
        [
            (100, 1000, 1, 2000, 2204, 15030.0),
            (10, 100, 1, 200, 404, 1530.0),
            (2, 10, 0, 0, 204, 30.0),
            (1, 2, 0, 0, 204, 30.0),
        ],
    )


def test_turnover_carries_stock_level_forward_until_next_update_or_last_message(spark):
    def build_timed_messages(*messages):
        return builders.table(
            spark,
            MESSAGE_SCHEMA,
            [
                {"published_at": NOON + timedelta(seconds=s), "payload": p}
                for s, p in messages
            ],
        )

    orders = build_timed_messages(
        (0, payload(warehouse_quantity=99)),
        (1, payload(warehouse_quantity="?", quantity=2)),
        (1, payload(quantity=-5, warehouse_quantity=100)),
    )
    restocks = build_timed_messages(
        (0, payload()), (4, payload(product="Last")), (4, "ping")
    )
    expected = [("Stapler", 99.75, 0.25, 3, 3 / 99.75), ("Last", None, None, 0, None)]
    assert_rows(
        inventory_turnover(orders, restocks).drop("category", "sub_category"), expected
    )


def test_quality_profile_normalizes_only_case_and_surrounding_spaces(spark):
    orders = builders.orders(
        spark,
        {"quantity": 0},
        {"product": " STAPLER "},
        {"product": "Stapler\t"},
        {"product": None, "quantity": None},
    )
    profile = audits.history_quality_profile(orders).where(
        "column_name IN ('product', 'quantity', 'order_datetime')"
    )
    assert_rows(
        profile,
        [
            ("product", 4, 1, 3, 2, None),
            ("quantity", 4, 1, 2, None, 1),
            ("order_datetime", 4, 0, 1, None, None),
        ],
    )


def test_replay_detection_uses_null_safe_equality_per_column(spark):
    orders = builders.orders(
        spark,
        {"quantity": None},
        {"unit_price": None},
        {"quantity": None},
        {},
        {"quantity": None},
        {},
    )
    assert_rows(
        audits.suspected_replays(orders).drop("product"),
        [(3, 1, 2, None), (5, 1, 3, None), (6, 4, 2, 10.0)],
    )


def test_reconciliation_counts_orders_dropped_for_null_keys_per_report(spark):
    orders = builders.orders(
        spark,
        {"product": None},
        {"order_datetime": None, "quantity": -2},
        {"last_name": None, "quantity": None},
    )
    dropped_revenue = {
        "sales_by_product": 10.0,
        "revenue_by_product": 10.0,
        "profit_by_product_category": 10.0,
    }
    dropped_revenue |= {
        "sales_heatmap": -20.0,
        "revenue_by_day": -20.0,
        "client_stats": 0.0,
    }
    expected = [
        (report, -10 - amount, 1, amount) for report, amount in dropped_revenue.items()
    ]
    assert_rows(
        audits.report_reconciliation(orders),
        [*expected, ("revenue_by_sub_category", -10.0, 0, 0.0)],
    )


def test_lateness_is_measured_in_calendar_days(spark):
    timestamps = (
        "2025-05-04T23:59:59",
        "2025-05-05T00:00:00",
        "2025-05-05T23:59:59",
        "soon",
    )
    payloads = *(payload(date_of_order=ts) for ts in timestamps), payload(
        date_of_order="2025-05-06T00:00:00", quantity=None
    )
    assert_rows(
        audits.order_lateness(events(spark, *payloads)),
        [(-1, 1, 0.0, 0.25), (0, 2, 20.0, 0.75), (1, 1, 10.0, 1.0)],
    )


def test_stock_continuity_expects_restock_only_below_reorder_point(spark):
    payloads = (
        payload(warehouse_quantity=level) for level in (201, 200, "?", 2199, 2199, 2198)
    )
    gaps = audits.stock_continuity_audit(
        events(spark, *payloads, extra=["warehouse_quantity"]),
        builders.catalog(spark, {}),
    )
    assert_rows(
        gaps.drop("category", "sub_category", "product"), [(5, 4, 2199, 2198, 2199)]
    )


def test_price_audit_reports_first_finding_and_allows_sales_at_cost(spark):
    catalog = builders.catalog(
        spark,
        {},
        {"product": "At cost", "price": 7.5},
        {"product": "Loss", "price": 7.49},
    )
    cases = [
        (payload(product="At cost", unit_price=7.5), None, None),
        (payload(product=None, unit_price=None), "unknown_product", None),
        (payload(unit_price=11, production_price=None), "missing_price", 1.0),
        (
            payload(unit_price=9.99, production_price=12, quantity=3),
            "price_differs",
            -0.03,
        ),
        (payload(production_price=12), "cost_differs", 0.0),
        (payload(product="Loss", unit_price=7.49, quantity=None), "below_cost", None),
    ]
    findings = audits.order_price_audit(
        events(spark, *(text for text, *_ in cases)), catalog
    )
    assert_rows(
        findings.select("seq", "finding", "overcharge"),
        [(seq, *case[1:]) for seq, case in enumerate(cases, 1) if case[1]],
    )


def test_elasticity_compares_within_products_and_requires_price_variation(spark):
    halved_price_lines = {"sales": 8.0, "quantity": 1}, {"sales": 16.0, "quantity": 4}
    lines = (
        *halved_price_lines,
        {"product": "Dear", "sales": 900.0},
        *[{"sub_category": "Flat"}] * 2,
        {"quantity": 0},
    )
    assert_rows(
        price_elasticity(builders.sales(spark, *lines)).drop("category"),
        [("Tools", 3, 2, -2.0), ("Flat", 2, 1, None)],
    )


def test_demand_window_includes_start_and_excludes_end(spark, tmp_path):
    windows = SlidingDemand(spark, str(tmp_path)).aggregate(
        builders.orders(spark, order_on_day(0), order_on_day(1, quantity=None))
    )
    expected = [
        (MONDAY + timedelta(hours=offset), 1, *((1, 10.0) if offset <= 0 else (0, 0.0)))
        for offset in range(-18, 25, 6)
    ]
    assert_rows(windows.drop("category"), expected)
