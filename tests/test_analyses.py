"""Analytics tests on small inputs with hand-calculated expected results."""

from datetime import date, datetime, timedelta

from ordermill.analytics.inventory import suggested_reorder_points
from ordermill.analytics.returns import return_matches
from ordermill.analytics.revenue import revenue_bridge
from tests import builders
from tests.comparison import assert_rows


def _order_on_day(day: int, **fields) -> dict:
    return {"order_datetime": datetime(2025, 1, 1) + timedelta(days=day), **fields}


def test_revenue_bridge_effects_reconcile_month_over_month_sales(spark):
    january = [
        _order_on_day(0, quantity=4),
        _order_on_day(1, product="Lost", unit_price=7),
    ]
    february = [
        _order_on_day(31, quantity=6, unit_price=9),
        _order_on_day(32, product="New", unit_price=3),
    ]
    orders = builders.orders(spark, *january, *february, _order_on_day(33, quantity=-1))
    expected = [
        ("Office", date(2025, 1, 1), 0.0, 0.0, 0.0, 47.0, 0.0, 47.0),
        ("Office", date(2025, 2, 1), 47.0, 20.0, -6.0, 3.0, -7.0, 57.0),
    ]
    assert_rows(revenue_bridge(orders), expected)


def test_return_is_validated_against_latest_prior_purchase(spark):
    purchases = [
        _order_on_day(5, quantity=3),
        _order_on_day(1, quantity=9),
        _order_on_day(6, first_name="Bo", quantity=1),
    ]
    returns = [
        (_order_on_day(0, quantity=-1), None, "no_purchase"),
        (_order_on_day(2, quantity=-9), 2, "ok"),
        (_order_on_day(7, quantity=-1, unit_price=10.01), 1, "dearer_than_bought"),
        (_order_on_day(35, quantity=-1, unit_price=None), 1, "ok"),
        (_order_on_day(36, quantity=-1), 1, "late"),
        (_order_on_day(37, quantity=-1), 1, "more_than_bought"),
        (_order_on_day(7, first_name="Bo", quantity=-1), 3, "ok"),
        (_order_on_day(7, first_name="Bo", quantity=-1), 3, "more_than_bought"),
    ]
    orders = builders.orders(
        spark,
        *purchases,
        *(order for order, *_ in returns),
        {"quantity": -1, "product": None}
    )
    expected = [
        (seq, *outcome) for seq, (_, *outcome) in enumerate(returns, len(purchases) + 1)
    ]
    assert_rows(
        return_matches(orders).select("seq", "purchase_seq", "finding"), expected
    )


def test_variable_demand_has_higher_reorder_point_than_steady_demand(spark):
    steady_orders = [
        _order_on_day(day, product="Steady", quantity=5) for day in (9, 10)
    ]
    variable_orders = [
        _order_on_day(10, product="Uneven", quantity=10),
        _order_on_day(8, product="Uneven", quantity=900),
    ]
    products = builders.catalog(
        spark, *({"product": name} for name in ("Steady", "Uneven", "Unsold"))
    )
    reorder_points = suggested_reorder_points(
        products,
        builders.orders(spark, *steady_orders, *variable_orders),
        days=2,
        lead_days=4,
    )
    assert_rows(
        reorder_points.select(
            "product",
            "daily_units",
            "daily_deviation",
            "suggested_point",
            "freed_capital",
        ),
        [
            ("Steady", 5.0, 0.0, 20, 1350.0),
            ("Uneven", 5.0, 5.0, 44, 1170.0),
            ("Unsold", 0.0, 0.0, 2, 1485.0),
        ],
    )
