from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ordermill.schemas import INTEGER, TEXT, struct_of
from ordermill.session import create_literal_df
from ordermill.sources.history import (
    CompactionError,
    OrderHistoryTable,
    RestockHistoryTable,
)
from ordermill.sources.stored import (
    KeyedTable,
    LogTable,
    SourceProgress,
    VersionedTable,
)
from tests import builders
from tests.comparison import assert_rows, collect_sorted_rows
from tests.faults import stopping_at


def _pairs(spark, **values):
    return create_literal_df(spark, values.items(), struct_of(key=TEXT, value=INTEGER))


def test_append_is_idempotent_per_source_and_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(_pairs(spark, a=1), SourceProgress("left", 0))
    table.append(_pairs(spark, a=2), SourceProgress("right", 0))
    VersionedTable(spark, str(tmp_path)).append(
        _pairs(spark, a=3), SourceProgress("left", 0)
    )
    assert_rows(table.read(), [("a", 1), ("a", 2)])


def test_failed_write_preserves_table_and_cleans_up_staging(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(_pairs(spark, a=1))
    with stopping_at(str(tmp_path)):
        table.replace(_pairs(spark, a=2))
    assert_rows(table.read(), [("a", 1)])
    assert not list((tmp_path / "_staging").iterdir())


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    concurrent_writer = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        table.replace(
            _pairs(spark, a=1),
            before_switch=lambda *_: concurrent_writer.append(_pairs(spark, b=2)),
        )
    assert_rows(table.read(), [("b", 2)])


def test_cleanup_removes_only_stale_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(_pairs(spark, a=1))
    table = VersionedTable(spark, str(tmp_path))
    for value in (2, 3, 4):
        table.replace(_pairs(spark, a=value))
    assert sorted(int(path.name[1:]) for path in tmp_path.glob("v*")) == [1, 3, 4]


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path / "absent")).read()


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_versions=3)
    expected = {}
    for changes in (
        {"a": 1, "b": 1, "c": 1},
        {"a": 2, "b": None},
        {"d": 3},
        {"b": 4, "c": None},
    ):
        table.upsert(_pairs(spark, **changes), delete_if=F.col("value").isNull())
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(table.read(), expected.items())
    assert (len(table.head().compacted), table.head().recent_versions) == (1, 1)
    assert_rows(table.lookup(_pairs(spark, b=0, c=0, z=0)), [("b", 4)])


def test_small_upserts_do_not_rewrite_large_base_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.seed(
        spark.range(100_000).select(
            F.col("id").cast("string").alias("key"), F.xxhash64("id").alias("value")
        )
    )
    for key in range(40):
        table.upsert(
            _pairs(spark, **{str(key): key % 2}), delete_if=F.col("value") == 0
        )
    assert table.head().compacted[0] == 1
    assert_rows(
        table.read().where("CAST(key AS INT) < 40"),
        [(str(key), 1) for key in range(1, 40, 2)],
    )
    assert table.read().count() == 100_000 - 20


def test_log_compaction_preserves_rows_and_bounds_directory_count(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), max_versions=3, cluster_by=["value"])
    for batch_id in range(20):
        table.append(_pairs(spark, a=batch_id), SourceProgress("topic", batch_id))
    assert_rows(table.read(), [("a", batch_id) for batch_id in range(20)])
    assert_rows(table.read_version(), [("a", 19)])
    assert len(list(tmp_path.glob("v*"))) <= 8


def test_commit_timestamps_are_monotonic_after_clock_rollback(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    commit_times = []
    with patch("ordermill.sources.stored.datetime", wraps=datetime) as mock_datetime:
        for minute in (59, 0):
            mock_datetime.now.return_value = datetime(2025, 11, 2, 1, minute)
            table.append(_pairs(spark, a=1))
            commit_times.append(datetime.fromisoformat(table.head().written_at))
    assert commit_times[0] < commit_times[1]


def test_reopened_history_preserves_rows_and_source_order(spark, tmp_path):
    history = OrderHistoryTable(spark, str(tmp_path))
    assert history.read().count() == 0
    initial_orders = builders.orders(spark, {"seq": 2**63 - 1, "product": "first"})
    history.catch_up(initial_orders, "history")
    initial_version = history.head().version

    reopened = OrderHistoryTable(spark, str(tmp_path))
    reopened.catch_up(initial_orders, "history")
    reopened.add(
        builders.orders(spark, {"seq": -(2**63), "product": "second"}),
        SourceProgress("topic", 0),
    )
    reopened.compact()
    assert [row.product for row in reopened.arrivals().orderBy("seq").collect()] == [
        "first",
        "second",
    ]
    assert_rows(
        reopened.arrivals(after=initial_version).select("product"), [("second",)]
    )


def test_compaction_commits_only_if_rows_are_unchanged(spark, tmp_path, monkeypatch):
    history = OrderHistoryTable(spark, str(tmp_path))
    order_times = [
        datetime(2024, 1, 31, 23, 59),
        None,
        datetime(2024, 2, 1),
        datetime(2024, 2, 1),
    ]
    history.catch_up(
        builders.orders(spark, *({"order_datetime": time} for time in order_times)),
        "history",
    )
    original_rows = collect_sorted_rows(history.read())

    with monkeypatch.context() as patcher, pytest.raises(CompactionError):
        patcher.setattr(
            history,
            "_laid_out",
            lambda orders: orders.withColumn("ship_type", F.lit("changed")),
        )
        history.compact()
    assert_rows(history.read(), original_rows)

    history.compact()
    assert_rows(history.read(), original_rows)
    month_partitions = {
        path.name.removeprefix("order_month=")
        for path in tmp_path.glob("v*/order_month=*")
    }
    assert month_partitions == {"2024-01", "2024-02", "unknown"}


def test_history_compaction_rewrites_only_new_appends(spark, tmp_path):
    history = RestockHistoryTable(spark, str(tmp_path), max_appends=2)
    versions = []
    for batch_id in range(6):
        history.add(
            builders.restocks(spark, {"seq": -batch_id, "product": str(batch_id)}),
            SourceProgress("topic", batch_id),
        )
        versions.append(history.head().version)

    assert [
        history.read_version(version).count() for version in history.head().compacted
    ] == [1, 2, 2]
    assert [row.product for row in history.arrivals().orderBy("seq").collect()] == list(
        "012345"
    )
    for batch_id, version in enumerate(versions):
        assert history.arrivals(after=version).count() == 5 - batch_id
    assert not (tmp_path / f"v{2:010d}").exists()
