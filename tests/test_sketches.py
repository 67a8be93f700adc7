"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermill.analytics import sketches
from ordermill.queries import analyses
from ordermill.schemas import TIME
from tests import builders
from tests.comparison import assert_rows, connect_duckdb, collect_sorted_rows


def _group_order_values(
    data_dir: str, key_expr: str, *value_exprs: str
) -> dict[object, list]:
    """Group the selected order values by key, skipping rows where the key or any value is null."""
    groups = defaultdict(list)
    with connect_duckdb(data_dir) as conn:
        for row in conn.sql(
            f"SELECT {key_expr}, {', '.join(value_exprs)} FROM order_history"
        ).fetchall():
            if None not in row:
                groups[row[0]].append(row[1:])
    return groups


def _approx_within(rel_tolerance: float, expected: int):
    return pytest.approx(expected, rel=rel_tolerance, abs=2)


def test_approx_active_clients_within_tolerance(spark, data_dir):
    clients = _group_order_values(
        data_dir, "order_datetime::DATE", "first_name", "last_name"
    )
    estimates = collect_sorted_rows(analyses.approx_active_clients(spark, data_dir))
    assert sorted(day for day, *_ in estimates) == sorted(clients)
    for day, order_count, daily_estimate, trailing_estimate in estimates:
        window_clients = {
            client
            for other_day in clients
            if 0 <= (day - other_day).days < 28
            for client in clients[other_day]
        }
        assert order_count == len(clients[day])
        assert daily_estimate == _approx_within(0.05, len(set(clients[day])))
        assert trailing_estimate == _approx_within(0.05, len(window_clients))


def test_approx_shared_clients_within_tolerance(spark, data_dir):
    clients = {
        category: set(rows)
        for category, rows in _group_order_values(
            data_dir, "category", "first_name", "last_name"
        ).items()
    }
    estimates = collect_sorted_rows(analyses.approx_shared_clients(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(clients), 2)
    )
    for a, b, count_a, count_b, shared_count in estimates:
        assert (count_a, count_b) == (
            _approx_within(0.05, len(clients[a])),
            _approx_within(0.05, len(clients[b])),
        )
        assert abs(shared_count - len(clients[a] & clients[b])) <= max(
            2, 0.03 * len(clients[a] | clients[b])
        )


def test_client_estimates_within_tolerance_at_high_cardinality(spark):
    row_id = F.col("id")
    orders = spark.range(300_000).select(
        (row_id % 200_000).cast("string").alias("first_name"),
        F.lit("Reed").alias("last_name"),
        F.when(row_id < 150_000, "early").otherwise("late").alias("category"),
        F.lit("2025-05-05").cast(TIME).alias("order_datetime"),
    )
    estimate = sketches.approx_active_clients(orders).first()
    assert estimate.daily_clients == _approx_within(0.03, 200_000)
    assert (
        sketches.approx_active_clients(orders.union(orders.repartition(3))).first()[2:]
        == estimate[2:]
    )
    assert sketches.approx_shared_clients(
        orders
    ).first().shared_clients == _approx_within(0.05, 100_000)


def test_clients_with_same_concatenated_name_are_distinct(spark):
    orders = builders.orders(
        spark,
        {"first_name": "ab", "last_name": "c"},
        {"first_name": "a", "last_name": "bc"},
    )
    assert_rows(sketches.approx_active_clients(orders), [(date(2025, 5, 5), 2, 2, 2)])


def test_approx_order_value_quantiles_within_rank_error(spark, large_data_dir):
    month = "date_trunc('month', order_datetime)::DATE"
    orders = _group_order_values(
        large_data_dir, "category", month, "(unit_price * quantity)::DOUBLE"
    )
    estimates = collect_sorted_rows(
        analyses.approx_order_value_quantiles(spark, large_data_dir)
    )
    assert len(estimates) == len(
        {(category, month) for category in orders for month, _ in orders[category]}
    )
    for category, month, count, *quantiles in estimates:
        values = sorted(
            value for order_month, value in orders[category] if order_month == month
        )
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_best_sellers_within_tolerance(spark, large_data_dir):
    products_by_month = _group_order_values(
        large_data_dir, "date_trunc('month', order_datetime)::DATE", "product"
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            analyses.approx_best_sellers(spark, large_data_dir)
        )
    }
    for month, products in products_by_month.items():
        for (product,), count in Counter(products).items():
            if estimate := estimates.pop((month, product), None):
                assert count >= 0.004 * len(products)
                assert estimate == (
                    pytest.approx(count, abs=0.001 * len(products)),
                    len(products),
                )
            else:
                assert count < 0.005 * len(products)
    assert not estimates


def test_approx_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    product = (
        F.when(bucket < 5, "listed")
        .when(bucket < 8, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    orders = spark.range(400_000).withColumns(
        {"product": product, "order_datetime": F.lit("2025-05-05").cast(TIME)}
    )
    assert collect_sorted_rows(sketches.approx_best_sellers(orders)) == [
        (date(2025, 5, 1), "listed", pytest.approx(2000, abs=400), 400_000)
    ]
