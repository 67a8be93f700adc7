"""Test the physical plan properties that determine whether a query scales to a large cluster."""

import re

import pytest

from ordermill.analytics.revenue import checkout_mix
from ordermill.queries.index import all_queries
from tests import builders


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def test_report_prunes_columns_pushes_down_filters_and_shuffles_once(plan_of):
    plan = plan_of("revenue_by_product")
    assert (
        "ReadSchema: struct<product:string,quantity:bigint,unit_price:decimal(12,2)>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(product)]" in plan
    assert _count_operators(plan, "Exchange") == 1


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("trending_products"))


def test_filters_on_decoded_fields_do_not_reparse_json(plan_of):
    assert (
        len(
            re.findall(
                r"from_json\(\S*?first_name,StringType", plan_of("shipping_revenue")
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["request_rejects", "inventory_roll_forward", "reorder_policy_backtest"]
)
def test_stock_totals_use_no_window_operator(plan_of, name):
    assert _count_operators(plan_of(name), "Window") == 0


@pytest.mark.parametrize(
    "name", ["stock_ledger", "dead_stock", "order_price_audit", "orders_by_ship_mode"]
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    plan_of, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search("Broadcast|Cartesian|EvalPython", plan_of(name))


@pytest.mark.parametrize("orders", [1000, 3000])
def test_checkout_mix_partitions_scale_with_order_count(
    spark, monkeypatch, capsys, orders
):
    monkeypatch.setattr("ordermill.session.ROWS_PER_TASK", 16)
    checkout_mix(builders.orders(spark, *[{}] * orders)).explain()
    assert re.search(
        rf"hashpartitioning\(first_name#\d+, last_name#\d+, {orders // 2}\)",
        capsys.readouterr().out,
    )


def test_ledger_shuffles_requests_once(plan_of):
    assert _count_operators(plan_of("stock_ledger"), "Exchange") == 1


def test_ledger_windows_are_partitioned_by_slice_at_any_size(plan_of, at_any_size):
    windows = set(
        re.findall(
            r"windowspecdefinition\((.*?) ASC",
            re.sub(r"#\d+L?", "", plan_of("stock_ledger")),
        )
    )
    assert windows == {"category, sub_category, product, slice, seq"}
