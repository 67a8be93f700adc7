import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from threading import Event

from pyspark.sql import functions as F

from ordermill.operators.facts import BY_HOUR
from ordermill.operators.ledger import RestockPolicy
from ordermill.operators.messages import ORDERS, RESTOCKS, valid_orders, valid_restocks
from ordermill.plans.fulfilment import Fulfilment
from ordermill.plans.histories import Histories
from ordermill.schemas import MESSAGE_SCHEMA
from ordermill.sources.stored import SourceProgress
from ordermill.streaming import sales, services, stock
from ordermill.streaming.live_tables import LIVE_TABLES
from ordermill.streaming.replay import ReplaySource, replay
from ordermill.streaming.sinks import DEFAULT_STREAM_NAME
from tests import builders
from tests.builders import payload
from tests.comparison import assert_rows
from tests.faults import stopping_at

# The next hour is skipped in the session time zone because daylight saving time starts.
BEFORE_DST_TRANSITION = datetime(2025, 3, 9, 1, 59, 30)


def _replay_with_failure(
    df, start_query, path_fragment: str, after: bool = False
) -> None:
    """Replay `df` in two micro-batches, injecting a write failure so that the first is retried."""
    source = ReplaySource(df, 2)
    source.deliver_next()
    with stopping_at(path_fragment, after):
        start_query(source.stream).awaitTermination()
    source.deliver_next()
    start_query(source.stream).awaitTermination()


def test_ingest_routes_each_message_exactly_once_after_failure(spark, tmp_path):
    messages = builders.build_messages(
        spark, "ping", payload(), payload(), payload(), payload(quantity="1"), payload()
    )
    histories = Histories(spark, str(tmp_path))
    _replay_with_failure(
        messages,
        lambda stream: services.start_ingest(stream, ORDERS, histories),
        "quarantine",
    )
    assert_rows(histories.orders.read().select("seq"), [(2,), (3,), (4,), (6,)])
    assert_rows(
        histories.quarantine(ORDERS).read().select("seq", "reason"),
        [(1, "malformed"), (5, "wrong_type")],
    )


def test_fulfilment_stream_recovers_from_failure_before_stock_commit(spark, tmp_path):
    job = Fulfilment(
        str(tmp_path), builders.catalog(spark, {}), builders.tariffs(spark)
    )
    requests = builders.requests(spark, {}, {}, {}, {})
    _replay_with_failure(
        requests,
        lambda stream: services.start_fulfilment(stream, job),
        job.catalog.folder.path,
    )
    events = job.broker.read_events(ORDERS)
    assert_rows(
        events.select("seq", "warehouse_quantity"),
        [(1, 2199), (2, 2198), (3, 2197), (4, 2196)],
    )
    assert job.broker.read(RESTOCKS).count() == 1
    assert_rows(job.catalog.read().select("warehouse_quantity"), [(2196,)])


def test_batch_and_streaming_fulfilment_share_progress(spark, tmp_path):
    job = Fulfilment(
        str(tmp_path), builders.catalog(spark, {}), builders.tariffs(spark)
    )
    requests = builders.requests(spark, {}, {}, {})
    job.run(requests.where("seq = 1"))
    replay(
        [requests.where("seq <= 2")],
        lambda stream: services.start_fulfilment(stream, job),
        count=1,
    )
    job.run(requests)
    assert_rows(
        job.broker.read_events(ORDERS).select("seq", "warehouse_quantity"),
        [(1, 2199), (2, 2198), (3, 2197)],
    )


def test_aggregation_is_idempotent_when_written_batch_is_replayed(spark, tmp_path):
    client_stats = sales.LiveClientStats(spark, str(tmp_path))
    orders = builders.orders(
        spark, {}, {"first_name": "Bo"}, {"order_datetime": None}, {"last_name": None}
    )
    _replay_with_failure(orders, client_stats.start, str(tmp_path), after=True)
    assert_rows(
        client_stats.read(), [("Ada", "Reed", 2, 20.0, 1), ("Bo", "Reed", 1, 10.0, 1)]
    )


def test_product_can_enter_top_k_in_later_batch(spark, tmp_path):
    top_products = sales.LiveTopExpress(spark, str(tmp_path), k=1)
    replay(
        [builders.orders(spark, *({"product": name} for name in "aabcdebb"))],
        top_products.start,
        count=2,
    )
    assert_rows(top_products.read(), [("b", 3)])


def test_alert_state_persists_across_batches_and_restart(spark, tmp_path, as_if_large):
    stock_levels = [100, 99, 5, 5, 5, None, 100, 100]
    messages = builders.build_messages(
        spark, *(payload(new_warehouse_quantity=level) for level in stock_levels)
    )
    alerts = stock.LowStockAlerts(spark, str(tmp_path))
    _replay_with_failure(
        messages,
        lambda stream: alerts.start(valid_restocks(stream)),
        alerts.states.version_path(2),
    )
    assert_rows(
        alerts.read().select("seq", "alert", "stock"),
        [(2, "low", 99), (7, "recovered", 100)],
    )


def _build_timestamped_messages(spark, *events: tuple[float, str]):
    rows = [
        {
            "published_at": BEFORE_DST_TRANSITION + timedelta(seconds=offset),
            "payload": text,
        }
        for offset, text in events
    ]
    return builders.table(spark, MESSAGE_SCHEMA, rows)


def test_order_takes_precedence_over_restock_with_same_timestamp(spark, tmp_path):
    orders = _build_timestamped_messages(
        spark,
        (5, payload(warehouse_quantity=99)),
        (1, payload()),
        (9, payload(warehouse_quantity="1")),
    )
    restocks = _build_timestamped_messages(spark, (0, payload()), (5, payload()))
    readings = stock.get_stock_readings(
        valid_orders(orders, "warehouse_quantity"), valid_restocks(restocks)
    )
    stock_levels = stock.LiveStock(spark, str(tmp_path)).aggregate(readings)
    assert_rows(
        stock_levels.select("live_stock", "topic", "low_stock"),
        [(99, ORDERS.name, True)],
    )


def test_restocks_join_orders_within_one_minute_across_batches(spark, tmp_path):
    matching = payload(warehouse_quantity=2199)
    orders = _build_timestamped_messages(
        spark,
        (-60.001, matching),
        (-60, matching),
        (1, payload()),
        (2, matching),
        (60, matching),
        (60.001, matching),
    )
    restocks = _build_timestamped_messages(
        spark, (0, payload()), (1, payload(product=None)), (2, "ping"), (500, payload())
    )
    triggers = stock.RestockTriggers(spark, str(tmp_path))

    def start_query(order_messages, restock_messages):
        return triggers.start(
            valid_restocks(restock_messages),
            valid_orders(order_messages, "warehouse_quantity"),
        )

    replay([orders, restocks], start_query, count=2)
    assert_rows(
        triggers.read().select("restock_seq", "order_seq"),
        [(1, 2), (1, 4), (1, 5), (2, None), (4, None)],
    )


def test_order_arriving_days_late_still_matches_restock(spark, tmp_path):
    day_seconds = 86_400
    orders = _build_timestamped_messages(
        spark,
        (day_seconds, payload()),
        (2 * day_seconds, payload()),
        (2, payload(warehouse_quantity=2199)),
    )
    restocks = _build_timestamped_messages(
        spark, (0, payload()), (day_seconds, payload()), (2 * day_seconds, payload())
    )
    triggers = stock.RestockTriggers(spark, str(tmp_path / "triggers"))
    topics = {"restocks": restocks, "orders": orders}
    for seq in (1, 2, 3):
        for name, messages in topics.items():
            messages.where(F.col("seq") == seq).write.mode("append").parquet(
                str(tmp_path / name)
            )
        restock_stream, order_stream = (
            spark.readStream.schema(MESSAGE_SCHEMA).parquet(str(tmp_path / name))
            for name in topics
        )
        triggers.start(
            valid_restocks(restock_stream),
            valid_orders(order_stream, "warehouse_quantity"),
        ).awaitTermination()
    assert_rows(
        triggers.read().select("restock_seq", "order_seq"),
        [(1, 3), (2, None), (3, None)],
    )


def test_restocks_from_single_run_match_orders_one_to_one(spark, tmp_path):
    catalog = builders.catalog(
        spark, {"max_order_quantity": 1, "warehouse_quantity": 1}
    )
    job = Fulfilment(
        str(tmp_path / "served"),
        catalog,
        builders.tariffs(spark),
        policy=RestockPolicy(1, 1),
    )
    job.run(builders.requests(spark, *[{}] * 10))
    triggers = LIVE_TABLES["restock_triggers"]
    path = str(tmp_path / "triggers")
    triggers.start(spark, path, job.broker).awaitTermination()
    assert_rows(
        triggers.open(spark, path).read().select("restock_seq", "order_seq"),
        [(seq, seq) for seq in range(1, 11)],
    )


def test_sessionization_of_out_of_order_batches_matches_sorted_input(spark, tmp_path):
    rng = random.Random(3)
    step = timedelta(minutes=10)
    events = [
        (rng.choice("AB"), BEFORE_DST_TRANSITION + step * rng.randrange(90))
        for _ in range(80)
    ]
    expected = []
    for name, time in sorted(events):
        if (
            expected
            and expected[-1][0] == name
            and time - expected[-1][2] <= timedelta(minutes=30)
        ):
            expected[-1][2:] = time, expected[-1][3] + 1
        else:
            expected.append([name, time, time, 1])

    sessions = sales.ShoppingSessions(spark, str(tmp_path))
    orders = builders.orders(
        spark, *({"first_name": name, "order_datetime": time} for name, time in events)
    )
    replay([orders], sessions.start)
    assert_rows(
        sessions.read().select(
            "first_name", "session_start", "session_end", "order_count"
        ),
        expected,
    )


def test_superseded_session_stays_deleted_when_older_days_are_skipped(spark, tmp_path):
    midnight = datetime(2025, 5, 6)
    minute_offsets = [-2000, 10, -20, -50, 35, 3000]
    orders = builders.orders(
        spark,
        *(
            {"order_datetime": midnight + timedelta(minutes=offset)}
            for offset in minute_offsets
        ),
    )
    sessions = sales.ShoppingSessions(spark, str(tmp_path))
    source = ReplaySource(orders.where("seq <= 2"), 1)
    source.deliver_next()
    sessions.start(source.stream).awaitTermination()
    sessions.add(orders.where("seq IN (3, 4)"), SourceProgress(DEFAULT_STREAM_NAME, 1))
    sessions.add(orders.where("seq > 4"), SourceProgress(DEFAULT_STREAM_NAME, 2))
    expected = [
        (midnight + timedelta(minutes=offset), count)
        for offset, count in [(-2000, 1), (-50, 4), (3000, 1)]
    ]
    assert_rows(sessions.read().select("session_start", "order_count"), expected)


def test_live_dashboard_keeps_ingesting_and_retries_failed_refresh(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(services, "MAX_SUMMARY_VERSIONS", 1)
    orders = ReplaySource(
        builders.build_messages(
            spark, *(payload(unit_price=price) for price in (1, 2, 3, 4))
        ),
        2,
    )
    restocks = ReplaySource(builders.build_messages(spark, payload()), 1)
    service = services.LiveDashboard(spark, str(tmp_path))
    original_publish = service.dashboard.publish
    published = Event()

    def publish_only_when_complete(summarize):
        orders.deliver_next()
        if summarize(BY_HOUR).agg(F.sum("orders")).first()[0] != 4:
            raise OSError("simulated outage")
        failures = original_publish(summarize)
        published.set()
        return failures

    monkeypatch.setattr(service.dashboard, "publish", publish_only_when_complete)
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(service.run, orders.stream, restocks.stream, seconds=1)
        recovered = published.wait(timeout=300)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert recovered
    assert_rows(service.dashboard.read("sales_by_product"), [("Stapler", 4, 10.0, 1.0)])
