"""Test recovery of quarantined orders. The invalid payloads are synthetic."""

import json
import re
from decimal import Decimal

from ordermill.operators.messages import ORDERS
from ordermill.plans.histories import RECOVERED, Histories
from ordermill.queries.histories import recover_quarantined_orders
from ordermill.queries.sql import duckdb_sql
from ordermill.sources.stored import SourceProgress
from tests import builders
from tests.builders import payload
from tests.comparison import assert_rows, connect_duckdb


def test_recovery_repairs_only_unambiguous_numbers_and_is_idempotent(spark, tmp_path):
    json_like_name = ',"quantity": "5"'
    recoverable = [
        payload(quantity="-3", product=json_like_name),
        payload(unit_price="12,50", production_price="1.5"),
    ]
    ambiguous = [
        payload(unit_price="1,250"),
        payload(quantity="2.5"),
        payload(quantity="007"),
        payload(quantity="two"),
    ]
    messages = builders.build_messages(
        spark,
        payload(),
        *recoverable,
        *ambiguous,
        payload(quantity="3", product=7),
        "ping"
    )
    histories = Histories(spark, str(tmp_path))
    histories.recover_orders()
    for batch_id, condition in enumerate(["seq <= 2", "seq > 2"]):
        histories.ingest(
            ORDERS, messages.where(condition), SourceProgress("topic", batch_id)
        )
        histories.recover_orders()
        histories.recover_orders()

    assert_rows(
        histories.orders.read().select(
            "source", "seq", "product", "quantity", "unit_price"
        ),
        [
            ("topic", 1, "Stapler", 1, Decimal(10)),
            (RECOVERED, 2, json_like_name, -3, Decimal(10)),
            (RECOVERED, 3, "Stapler", 1, Decimal("12.5")),
        ],
    )
    assert histories.quarantine(ORDERS).read().count() == 8


def test_recovered_orders_match_python_reference(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        rejects = conn.sql(duckdb_sql("message_rejects")).fetchall()
    expected = []
    for topic, seq, reason, text in rejects:
        if (topic, reason) == (ORDERS.name, "wrong_type"):
            event = json.loads(text)
            quantity = str(event["quantity"])
            price = str(event["unit_price"]).replace(",", ".")
            if re.fullmatch(r"-?\d+", quantity) and re.fullmatch(
                r"-?\d+(\.\d\d?)?", price
            ):
                expected.append((seq, int(quantity), Decimal(price)))
    assert expected
    assert_rows(
        recover_quarantined_orders(spark, data_dir).select(
            "seq", "quantity", "unit_price"
        ),
        expected,
    )
