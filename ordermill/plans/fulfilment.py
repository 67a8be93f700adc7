"""Fulfilment jobs that process order requests into events, rejects and a catalog with current stock."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import ledger
from ordermill.operators.arrivals import select_new_rows
from ordermill.operators.catalog import Tariffs, edit_catalog, merge_catalogs
from ordermill.operators.ledger import SHOP_POLICY, RestockPolicy
from ordermill.operators.messages import ORDERS, RESTOCKS, encode
from ordermill.operators.sizes import fits_broadcast
from ordermill.schemas import CATALOG, ORDER_REQUEST_SCHEMA, PRODUCT_KEY
from ordermill.session import create_literal_df, run_concurrently
from ordermill.sources.scratch import materialize, scratch_scope
from ordermill.sources.stored import KeyedTable, LogTable, SourceProgress
from ordermill.sources.topics import Broker, FileBroker

REQUESTS = "requests"

_GIVEN = "given_catalog"
_EDITED = "edited_catalog"


def saved_catalog(spark: SparkSession, output: str) -> KeyedTable:
    """Return the catalog table in the fulfilment output folder."""
    return KeyedTable(spark, f"{output}/catalog", PRODUCT_KEY)


class Fulfilment:
    """Processes requests against a catalog that is seeded from `catalog` and persisted across runs.

    If `catalog` has changed since it was last passed, it is merged in: its products, prices and limits
    take effect, and existing products keep their stock. To set stock or remove products, use `apply_edit`.

    A run first commits all request outcomes in a single write. Events, rejects and stock are
    derived from the committed outcomes, so an interrupted run is completed by the next one.
    """

    def __init__(
        self,
        output: str,
        catalog: DataFrame,
        tariffs: Tariffs,
        broker: Broker | None = None,
        policy: RestockPolicy = SHOP_POLICY,
    ):
        self.spark = catalog.sparkSession
        self.output = output
        self.tariffs = tariffs
        self.policy = policy
        self.broker = broker or FileBroker(self.spark, f"{output}/topics")
        self.outcomes = LogTable(self.spark, f"{output}/outcomes", cluster_by=["seq"])
        self.rejects = LogTable(self.spark, f"{output}/rejects")
        self.catalog = saved_catalog(self.spark, output)
        self._take_in(catalog, _GIVEN, merge_catalogs)

    def apply_edit(self, edited_catalog: DataFrame) -> None:
        """Apply a manually edited catalog. Reapplying the same edit after a restart is a no-op."""
        self._take_in(edited_catalog, _EDITED, edit_catalog)

    def run(self, requests: DataFrame) -> None:
        """Process the requests that have no outcome yet, in `seq` order.

        The outcomes table is the source of truth for processed requests in both batch and streaming runs.
        A late-arriving request is fulfilled from the stock available at processing time.
        """
        self._publish_last_run()
        with scratch_scope():
            if new_batch := select_new_rows(requests, self.outcomes, REQUESTS):
                new_requests, progress = new_batch
                stock = _read_stock_for_requests(new_requests, self.catalog)
                self.outcomes.append(
                    ledger.settle_requests(
                        new_requests, stock, self.tariffs, self.policy
                    ),
                    progress,
                )
        self._publish_last_run()

    def read_outcomes(self) -> DataFrame:
        """Return each processed request with its `outcome` (`accepted` or a reason) and order event values."""
        if self.outcomes.exists():
            return ledger.request_outcomes(self.outcomes.read())
        empty_df = create_literal_df(self.spark, [], ORDER_REQUEST_SCHEMA)
        return ledger.request_outcomes(
            ledger.settle_requests(empty_df, self.catalog.read(), self.tariffs)
        )

    def _take_in(
        self,
        catalog: DataFrame,
        source: str,
        merge_func: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge a catalog if its checksum has changed, committing the checksum together with the changes."""
        row_checksum = F.xxhash64(F.to_json(F.struct(*CATALOG.names)))
        checksum = catalog.agg(F.bit_xor(row_checksum)).first()[0] or 0
        head = self.catalog.head()
        progress = SourceProgress(source, checksum, is_new=True)
        if head.version == 0:
            self.catalog.upsert(catalog, progress)
        elif head.positions.get(source) != checksum:
            self._publish_last_run()
            changes = merge_func(self.catalog.read(), catalog).where(
                F.col("action") != "unchanged"
            )
            self.catalog.upsert(
                changes,
                progress,
                delete_if=F.col("action") == "removed",
                without=["action"],
            )

    def _publish_last_run(self) -> None:
        head = self.outcomes.head()
        progress = SourceProgress("outcomes", head.version)
        if head.recent_versions == 0 or self.catalog.head().covers(progress):
            return
        outcomes = self.outcomes.read_version()
        rejects = ledger.rejected_requests(outcomes).select(
            *ORDER_REQUEST_SCHEMA.names, "reason", "available_stock"
        )
        # Use the same timestamp for both topics, since consumers rely on it to match a restock to its order.
        publish = partial(
            self.broker.publish,
            batch=head.version,
            time=datetime.fromisoformat(head.written_at),
        )
        write_tasks = [
            lambda: publish(RESTOCKS, encode(ledger.restock_events(outcomes))),
            lambda: publish(ORDERS, encode(ledger.order_events(outcomes))),
            lambda: self.rejects.append(rejects, progress),
        ]
        run_concurrently(self.spark, write_tasks)
        # Commit the stock last, because its progress marks the whole run as published.
        self.catalog.upsert(ledger.closing_stock(outcomes, self.policy), progress)


def update_catalog_stock(
    catalog_table: KeyedTable,
    requests: DataFrame,
    tariffs: Tariffs,
    policy: RestockPolicy = SHOP_POLICY,
) -> None:
    """Apply new requests to the stored stock without producing events, which avoids a sort.

    A run first logs the `seq` of its requests together with the closing stock. The catalog is updated
    from that write-ahead log, so interrupted runs are recovered and reruns are idempotent.
    """
    run_log = LogTable(
        catalog_table.spark, f"{catalog_table.folder.path}/_runs", cluster_by=["seq"]
    )

    def apply_last_run() -> None:
        if (head := run_log.head()).recent_versions:
            catalog_table.upsert(
                run_log.read_version().where(F.col("seq").isNull()).drop("seq"),
                SourceProgress("runs", head.version),
            )

    apply_last_run()
    with scratch_scope():
        if new_batch := select_new_rows(requests, run_log, REQUESTS):
            new_requests, progress = new_batch
            closing_stock = ledger.closing_stock(
                ledger.admit_requests(
                    new_requests,
                    _read_stock_for_requests(new_requests, catalog_table),
                    tariffs,
                ),
                policy,
            )
            run_log.append(
                new_requests.select("seq").unionByName(
                    closing_stock, allowMissingColumns=True
                ),
                progress,
            )
    apply_last_run()


def _read_stock_for_requests(
    requests: DataFrame, catalog_table: KeyedTable
) -> DataFrame:
    """Read the stored catalog, filtered to the requested products if it is too large to broadcast."""
    full_catalog = catalog_table.read()
    return (
        full_catalog
        if fits_broadcast(full_catalog)
        else materialize(catalog_table.lookup(requests))
    )
