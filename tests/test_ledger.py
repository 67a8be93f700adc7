import random
from decimal import Decimal
from unittest.mock import patch

import pytest

from ordermill.operators import depletion, ledger
from ordermill.operators.depletion import deplete_stock
from ordermill.operators.ledger import RestockPolicy
from tests import builders
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("at_any_size")


def _generate_ledger_inputs(
    seed: int, largest_limit: int, largest_stock: int
) -> tuple[list[dict], list[dict]]:
    """Generate products and valid requests, skewed so that one low-stock product gets about half the requests."""
    rng = random.Random(seed)
    products = [
        {
            "product": f"p{i}",
            "max_order_quantity": rng.randint(1, largest_limit),
            "warehouse_quantity": rng.randint(-2, largest_stock),
        }
        for i in range(40)
    ]
    products[0] |= {"max_order_quantity": 400, "warehouse_quantity": largest_limit // 4}
    sampled = rng.choices(
        products, weights=[len(products), *[1] * (len(products) - 1)], k=2000
    )
    return products, [
        {"product": p["product"], "quantity": rng.randint(1, p["max_order_quantity"])}
        for p in sampled
    ]


def _fulfil_sequentially(
    products: list[dict], requests: list[dict], reorder_factor: int, lot_factor: int
) -> list[tuple]:
    stock = {product["product"]: product["warehouse_quantity"] for product in products}
    order_limits = {
        product["product"]: product["max_order_quantity"] for product in products
    }
    entries = []
    for seq, request in enumerate(requests, 1):
        name = request["product"]
        quantity = request["quantity"]
        stock_before = stock[name]
        accepted = quantity <= stock_before
        restocked = (
            accepted and stock_before - quantity < reorder_factor * order_limits[name]
        )
        stock[name] += restocked * lot_factor * order_limits[name] - accepted * quantity
        entries.append(
            (seq, name, quantity, accepted, stock_before, stock[name], restocked)
        )
    return entries


@pytest.mark.parametrize("factors", [(100, 1000), (2, 10), (1, 1)])
def test_ledger_matches_sequential_fulfilment(spark, factors):
    products, requests = _generate_ledger_inputs(
        seed=factors[1], largest_limit=12, largest_stock=30
    )
    inputs = (
        builders.requests(spark, *requests),
        builders.catalog(spark, *products),
        builders.tariffs(spark),
    )
    entries = ledger.stock_ledger(
        ledger.settle_requests(*inputs, RestockPolicy(*factors))
    )
    assert_rows(
        entries.drop("category", "sub_category"),
        _fulfil_sequentially(products, requests, *factors),
    )


@pytest.mark.parametrize("small_stock", [256, 8])
def test_depletion_matches_sequential_fulfilment(spark, small_stock):
    products, requests = _generate_ledger_inputs(
        seed=small_stock, largest_limit=60, largest_stock=400
    )
    inputs = (
        builders.requests(spark, *requests),
        builders.catalog(spark, *products),
        builders.tariffs(spark),
    )
    expected = {}
    for seq, name, quantity, accepted, *_ in _fulfil_sequentially(
        products, requests, 0, 0
    ):
        first_refused, orders, units = expected.get(name, (None, 0, 0))
        expected[name] = (
            first_refused or (None if accepted else seq),
            orders + accepted,
            units + accepted * quantity,
        )

    result = deplete_stock(ledger.validate_requests(*inputs), small_stock)
    assert_rows(
        result.select(
            "product", "first_refused_seq", "accepted_orders", "accepted_units"
        ),
        [(name, *outcome) for name, outcome in expected.items()],
    )


def test_depletion_pass_count_is_bounded_for_alternating_requests(spark):
    product = {
        "product": "p",
        "max_order_quantity": 10_000,
        "warehouse_quantity": 10_000,
    }
    requests = [
        {"product": "p", "quantity": units}
        for sold in range(7, 10_000, 7)
        for units in (7, 10_001 - sold)
    ]
    inputs = (
        builders.requests(spark, *requests),
        builders.catalog(spark, product),
        builders.tariffs(spark),
    )
    with patch.object(
        depletion, "_serve_until_halved", wraps=depletion._serve_until_halved
    ) as pass_spy:
        result = deplete_stock(ledger.validate_requests(*inputs))
    accepted = [
        units
        for _, _, units, is_accepted, *_ in _fulfil_sequentially(
            [product], requests, 0, 0
        )
        if is_accepted
    ]
    assert_rows(
        result.select("accepted_orders", "accepted_units"),
        [(len(accepted), sum(accepted))],
    )
    assert pass_spy.call_count <= 15


def test_ledger_scans_requests_at_most_three_times(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    products, requests = _generate_ledger_inputs(
        seed=1, largest_limit=12, largest_stock=30
    )
    df = builders.requests(spark, *requests)
    inputs = (
        df.mapInArrow(count_rows, df.schema),
        builders.catalog(spark, *products),
        builders.tariffs(spark),
    )
    ledger.settle_requests(*inputs).write.format("noop").mode("append").save()
    assert rows_read.value <= 3 * len(requests)


def test_stock_equal_to_reorder_point_does_not_trigger_restock(spark):
    requests = builders.requests(
        spark, {"quantity": 2}, {"quantity": 1, "date_of_order": "soon"}
    )
    catalog = builders.catalog(spark, {"warehouse_quantity": 202, "price": None})
    outcomes = ledger.settle_requests(requests, catalog, builders.tariffs(spark))
    assert_rows(
        ledger.restock_events(outcomes),
        [(2, "Office", "Tools", "Stapler", Decimal("7.5"), 200, 2199)],
    )
    assert_rows(
        ledger.order_events(outcomes).select(
            "warehouse_quantity", "unit_price", "ship_type_price", "date_of_order"
        ),
        [
            (200, None, Decimal(4), builders.NOON.isoformat()),
            (2199, None, Decimal(4), "soon"),
        ],
    )


def test_rejected_requests_report_first_matching_reason(spark):
    cases = [
        ({"product": None, "ship_mode": "Drone"}, "unknown_product", None),
        ({"product": "stapler"}, "unknown_product", None),
        ({"product": "No stock", "ship_mode": None}, "not_stocked", None),
        ({"product": "No limit"}, "not_stocked", None),
        ({"ship_mode": "same day", "ship_type": None}, "unknown_ship_mode", None),
        ({"ship_type": None, "quantity": 0}, "unknown_ship_type", None),
        ({"quantity": None}, "bad_quantity", None),
        ({"quantity": 2**63 - 1}, "bad_quantity", None),
        ({"product": "Zero limit"}, "bad_quantity", None),
        ({"quantity": 2}, "out_of_stock", 1),
    ]
    catalog = builders.catalog(
        spark,
        {"warehouse_quantity": 1},
        {"product": "No stock", "warehouse_quantity": None},
        {"product": "No limit", "max_order_quantity": None},
        {"product": "Zero limit", "max_order_quantity": 0},
    )
    requests = builders.requests(
        spark, *(request for request, *_ in cases), {"quantity": 1}, {"quantity": 2}
    )
    rejects = ledger.rejected_requests(
        ledger.settle_requests(requests, catalog, builders.tariffs(spark))
    )
    expected = [(seq, *outcome) for seq, (_, *outcome) in enumerate(cases, 1)]
    assert_rows(rejects.select("seq", "reason", "available_stock"), expected)


@pytest.mark.parametrize("factors", [(0, 5), (3, 2)])
def test_restock_policy_rejects_factors_that_allow_repeat_stockouts(factors):
    with pytest.raises(ValueError, match="reorder_factor"):
        RestockPolicy(*factors)
