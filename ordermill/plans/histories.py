"""Jobs that ingest order and restock messages into history tables and republish them."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.nulls import columns_or_nulls, present
from ordermill.operators.arrivals import select_new_rows
from ordermill.operators.messages import (
    ORDERS,
    RESTOCKS,
    Topic,
    select_valid_messages,
    decode,
    encode,
    select_invalid_messages,
    valid_orders,
    with_numbers_unquoted,
)
from ordermill.operators.ranking import with_global_row_number
from ordermill.schemas import PARTITION_OFFSET_SCHEMA, INTEGER
from ordermill.session import cached, run_concurrently
from ordermill.sources.history import (
    HistoryTable,
    OrderHistoryTable,
    RestockHistoryTable,
)
from ordermill.sources.stored import LogTable, SourceProgress, VersionedTable
from ordermill.sources.topics import HISTORY, Broker, FileBroker

RECOVERED = "recovered"


class Histories:
    """The order and restock histories in one folder, with a quarantine table per topic for invalid messages."""

    def __init__(self, spark: SparkSession, path: str):
        self.orders = OrderHistoryTable(spark, f"{path}/orders")
        self.restocks = RestockHistoryTable(spark, f"{path}/restocks")
        self._quarantines = {
            topic: LogTable(spark, f"{path}/quarantine/{topic.name}")
            for topic in (ORDERS, RESTOCKS)
        }

    def of(self, topic: Topic) -> HistoryTable:
        """Return the history table for a topic."""
        return self.orders if topic == ORDERS else self.restocks

    def quarantine(self, topic: Topic) -> VersionedTable:
        """Return the table of the topic's invalid messages, each with its `reason` and `payload`."""
        return self._quarantines[topic]

    def ingest(
        self, topic: Topic, messages: DataFrame, progress: SourceProgress
    ) -> None:
        """Write each message to the history or the quarantine exactly once, even if the batch is retried."""
        payload_if_invalid = F.when(F.col("reason").isNotNull(), F.col("payload"))
        quarantine = self.quarantine(topic)
        lineage_cols = *columns_or_nulls(messages, PARTITION_OFFSET_SCHEMA), F.lit(
            quarantine.head().version + 1
        ).cast(INTEGER).alias("append")
        with cached(
            decode(messages, topic).withColumn("payload", payload_if_invalid)
        ) as decoded_df:
            quarantine.append(
                select_invalid_messages(decoded_df, topic, *lineage_cols).hint(
                    "rebalance"
                ),
                progress,
            )
            # Commit the history last, so that its progress confirms both writes succeeded.
            self.of(topic).add(select_valid_messages(decoded_df), progress)

    def partition_accounts(self) -> DataFrame:
        """Return the next offset, ingested and quarantined counts, and `units` per Kafka topic and partition."""
        message_dfs = []
        for topic, units_col in (
            (ORDERS, "quantity"),
            (RESTOCKS, "new_warehouse_quantity"),
        ):
            kafka_cols = (
                F.lit(topic.name).alias("topic"),
                F.col("partition").alias("partition_id"),
                "offset",
            )
            history = self.of(topic).read()
            message_dfs.append(
                history.select(
                    *kafka_cols,
                    F.lit(True).alias("is_valid"),
                    F.col(units_col).alias("units"),
                )
            )
            if self.quarantine(topic).exists():
                message_dfs.append(
                    self.quarantine(topic)
                    .read()
                    .select(*kafka_cols, F.lit(False), F.lit(None))
                )
        by_partition = (
            reduce(DataFrame.union, message_dfs)
            .where(present("partition_id"))
            .groupBy("topic", "partition_id")
        )
        return by_partition.agg(
            (F.max("offset") + 1).alias("next_offset"),
            F.count_if("is_valid").alias("ingested"),
            F.count_if(~F.col("is_valid")).alias("quarantined"),
            total("units").alias("units"),
        )

    def recover_orders(self) -> None:
        """Reprocess newly quarantined orders that failed validation only because a number was sent as a string.

        The originals stay in quarantine for auditing. Restocks are not recovered, because a stock level
        appended late would be mistaken for the current one.
        """
        quarantine = self.quarantine(ORDERS)
        head = quarantine.head()
        processed_version = self.orders.head().positions.get(RECOVERED, 0)
        if head.version > processed_version:
            pending_df = quarantine.read_at(head, after=processed_version).where(
                F.col("append") > processed_version
            )
            wrong_type_df = pending_df.where(F.col("reason") == "wrong_type")
            repaired_df = with_numbers_unquoted(
                wrong_type_df.select("seq", "payload"), ORDERS
            )
            self.orders.add(
                valid_orders(repaired_df), SourceProgress(RECOVERED, head.version)
            )


def quarantine_messages(
    order_messages: DataFrame, restock_messages: DataFrame, quarantine: VersionedTable
) -> None:
    """Validate both topics without ingesting them, and store every invalid message with its reason."""
    invalid_orders = select_invalid_messages(decode(order_messages, ORDERS), ORDERS)
    invalid_restocks = select_invalid_messages(
        decode(restock_messages, RESTOCKS), RESTOCKS
    )
    quarantine.replace(invalid_orders.unionByName(invalid_restocks))


def republish(
    orders: DataFrame, restocks: DataFrame, broker: Broker, outbox: str | None = None
) -> None:
    """Publish both histories to their topics to backfill a new consumer.

    Published rows are tracked in the `outbox` folder, so later runs send only new rows.
    A `FileBroker` defaults to an outbox inside its own folder.
    """
    if outbox is None and not isinstance(broker, FileBroker):
        raise ValueError("Republishing to this broker needs an outbox folder")
    outbox = outbox or f"{broker.folder.path}/_outbox"
    histories = (orders, ORDERS), (restocks, RESTOCKS)
    send_tasks = [
        partial(_send_new_rows, df, topic, broker, f"{outbox}/{topic.name}")
        for df, topic in histories
    ]
    run_concurrently(orders.sparkSession, send_tasks)


def _send_new_rows(
    history: DataFrame, topic: Topic, broker: Broker, outbox: str
) -> None:
    """Queue new rows in the outbox before sending them, so a retry resends an identical batch."""
    queued_table, sent_table = (
        VersionedTable(history.sparkSession, f"{outbox}/{name}")
        for name in ("queued", "sent")
    )

    def send_last_batch() -> None:
        head = queued_table.head()
        progress = SourceProgress("queued", head.version)
        if head.version and not sent_table.head().covers(progress):
            batch_df = queued_table.read_version()
            broker.publish(
                topic,
                encode(batch_df),
                head.version,
                datetime.fromisoformat(head.written_at),
                HISTORY,
            )
            sent_table.replace(batch_df.groupBy().count(), progress)

    send_last_batch()
    if new_batch := select_new_rows(_renumber_seq(history), queued_table, "history"):
        queued_table.append(*new_batch)
        send_last_batch()


def _renumber_seq(history: DataFrame) -> DataFrame:
    """Renumber a stored history, whose `seq` spans appends and is too wide for the message schema."""
    if history.schema["seq"].dataType == INTEGER:
        return history
    return (
        with_global_row_number(history, ["seq"])
        .withColumn("seq", F.col("position"))
        .drop("position")
    )
