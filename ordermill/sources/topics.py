"""Message brokers for the order and restock topics, backed by JSON Lines files or Kafka.

Both provide streams with the columns of `schemas.MESSAGE_SCHEMA`, so jobs work with either.
"""

from collections.abc import Iterator
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ordermill.operators.messages import Topic
from ordermill.schemas import (
    PARTITION_OFFSET_SCHEMA,
    INTEGER,
    MESSAGE_SCHEMA,
    TEXT,
    TIME,
    struct_of,
)
from ordermill.sources.folders import HadoopPath

EVENTS, HISTORY = "batch", "history"

_CORRUPT_RECORD_COLUMN = "damaged_line"
_KAFKA_PARTITION_BITS = 16


class Broker(Protocol):
    """Interface for publishing and subscribing to topics."""

    def publish(
        self,
        topic: Topic,
        messages: DataFrame,
        batch: int,
        time: datetime,
        series: str = EVENTS,
    ) -> None:
        """Publish the output of `messages.encode`. A retry must pass the same `batch` and `series`.

        `time` is used as `published_at`, unless the broker assigns its own timestamps.
        """

    def subscribe(self, topic: Topic) -> DataFrame:
        """Return the topic as a stream, starting from its earliest message."""


class FileBroker:
    """Broker with one directory per topic and one `{"seq": ..., "published_at": ..., "payload": {...}}` per line.

    Publishing a batch is atomic and idempotent. Batches in the `HISTORY` series are gzipped,
    since a full history is over ten times larger in JSON than in Parquet.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_files_per_batch: int | None = None
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self._stream_options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )

    def publish(
        self,
        topic: Topic,
        messages: DataFrame,
        batch: int,
        time: datetime,
        series: str = EVENTS,
    ) -> None:
        target_dir = self._batch_folder(topic, batch, series)
        if target_dir.exists():
            return
        json_line = F.concat(
            F.lit('{"seq":'),
            F.col("seq").cast("string"),
            F.lit(f',"published_at":"{time.isoformat()}","payload":'),
            F.col("payload"),
            F.lit("}"),
        )
        options = {"compression": "gzip"} if series == HISTORY else {}
        with self.folder.staging() as staging_dir:
            staging_dir.writer(messages.select(json_line)).save(
                format="text", **options
            )
            staging_dir.publish_as(target_dir)

    def subscribe(self, topic: Topic) -> DataFrame:
        return _read_messages(
            self._topic_path(topic),
            self.spark.readStream.options(**self._stream_options),
        )

    def read(self, topic: Topic, batch: int | None = None) -> DataFrame:
        """Read one batch of messages, or all published messages if `batch` is None."""
        path = (
            self._topic_path(topic)
            if batch is None
            else self._batch_folder(topic, batch).path
        )
        return _read_messages(path, self.spark.read)

    def read_events(self, topic: Topic) -> DataFrame:
        """Read all published events with their raw payload fields, without validation."""
        reader = self.spark.read.schema(struct_of(seq=INTEGER, payload=topic.event))
        return reader.json(self._topic_path(topic), recursiveFileLookup=True).select(
            "seq", "payload.*"
        )

    def batches(self, topic: Topic, after: int) -> Iterator[int]:
        """Return the published event batch IDs greater than `after`, in ascending order."""
        latest_dir = (self.folder / topic.name).last_child(f"{EVENTS}-*")
        batch_ids = (
            range(after + 1, int(latest_dir.path.rpartition("-")[2]) + 1)
            if latest_dir
            else ()
        )
        return (
            batch for batch in batch_ids if self._batch_folder(topic, batch).exists()
        )

    def _batch_folder(
        self, topic: Topic, batch: int, series: str = EVENTS
    ) -> HadoopPath:
        return self.folder / f"{topic.name}/{series}-{batch:010d}"

    def _topic_path(self, topic: Topic) -> str:
        topic_dir = self.folder / topic.name
        topic_dir.make()
        return topic_dir.path


def _read_messages(path: str, reader: DataFrameReader | DataStreamReader) -> DataFrame:
    """Read JSON messages, using a corrupt record's raw line as its payload so it is quarantined intact."""
    schema = StructType(list(MESSAGE_SCHEMA)).add(_CORRUPT_RECORD_COLUMN, TEXT)
    records = reader.json(
        path,
        schema,
        recursiveFileLookup=True,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    return records.select(
        "seq",
        "published_at",
        F.coalesce("payload", _CORRUPT_RECORD_COLUMN).alias("payload"),
    )


class KafkaBroker:
    """Kafka-backed broker. Requires Spark's Kafka connector. Retried batches are redelivered (at-least-once)."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        max_messages_per_batch: int | None = None,
    ):
        self.spark = spark
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}
        self._stream_options = (
            {"maxOffsetsPerTrigger": max_messages_per_batch}
            if max_messages_per_batch
            else {}
        )

    def publish(
        self,
        topic: Topic,
        messages: DataFrame,
        batch: int,
        time: datetime,
        series: str = EVENTS,
    ) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._connection, topic=topic.name
        ).save()

    def subscribe(self, topic: Topic) -> DataFrame:
        return from_kafka_records(self.records(topic))

    def records(self, topic: Topic) -> DataFrame:
        """Return the topic as a stream of raw records in the Kafka connector's schema."""
        reader = self.spark.readStream.format("kafka").options(
            **self._connection, **self._stream_options
        )
        return reader.load(
            subscribe=topic.name, startingOffsets="earliest", includeHeaders=True
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. `seq` is sent as a header because parallel writes don't preserve order."""
    seq_header = F.struct(
        F.lit("seq").alias("key"),
        F.col("seq").cast("string").cast("binary").alias("value"),
    )
    return messages.select(
        F.col("payload").alias("value"), F.array(seq_header).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Without a `seq` header, `seq` orders by offset, then by partition.

    The `partition` and `offset` columns are kept so ingested rows can be traced back to the broker.
    """
    seq_header = F.get(F.filter("headers", lambda header: header["key"] == "seq"), 0)[
        "value"
    ]
    fallback_seq = F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")
    return records.select(
        F.coalesce(seq_header.cast("string").try_cast("long"), fallback_seq).alias(
            "seq"
        ),
        F.col("timestamp").cast(TIME).alias("published_at"),
        F.col("value").cast("string").alias("payload"),
        *PARTITION_OFFSET_SCHEMA.names,
    )
