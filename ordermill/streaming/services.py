"""The shop's long-running services: fulfilment, ingestion and the live dashboard."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.facts import (
    ORDER_GRAINS,
    RESTOCKS_BY_PRODUCT,
    Grain,
    order_facts,
    restock_facts,
)
from ordermill.operators.messages import ORDERS, RESTOCKS, Topic
from ordermill.plans.dashboard import Dashboard
from ordermill.plans.fulfilment import Fulfilment
from ordermill.plans.histories import Histories
from ordermill.sources.history import HistoryTable
from ordermill.sources.stored import Commit, SourceProgress, VersionedTable
from ordermill.streaming.sinks import get_checkpoint_location, start_foreach_batch

log = logging.getLogger(__name__)

REFRESH_SECONDS = 30
MAX_SUMMARY_VERSIONS = 16


def start_fulfilment(
    requests: DataFrame, fulfilment: Fulfilment, interval: str | None = None
) -> StreamingQuery:
    """Process each streamed request exactly once, even if a batch run or another stream also receives it.

    Each micro-batch runs through the batch ledger, using the saved catalog as its state. Unlike per-key
    streaming state, this distributes a hot key, such as a product on promotion, across many tasks.
    """
    return start_foreach_batch(
        requests,
        lambda batch, _: fulfilment.run(batch),
        get_checkpoint_location(fulfilment.outcomes),
        interval,
    )


def start_ingest(
    messages: DataFrame, topic: Topic, histories: Histories, interval: str | None = None
) -> StreamingQuery:
    """Append a topic's valid messages to its history, however late they arrive, and quarantine invalid ones."""
    return start_foreach_batch(
        messages,
        partial(histories.ingest, topic),
        get_checkpoint_location(histories.of(topic)),
        interval,
    )


@contextmanager
def _run_ingest_streams(
    order_messages: DataFrame,
    restock_messages: DataFrame,
    histories: Histories,
    interval: str | None,
) -> Iterator[list[StreamingQuery]]:
    """Start both ingestion queries and stop them when the context exits."""
    with ExitStack() as stack:
        queries = []
        for messages, topic in ((order_messages, ORDERS), (restock_messages, RESTOCKS)):
            queries.append(start_ingest(messages, topic, histories, interval))
            stack.callback(queries[-1].stop)
        yield queries


def _await_any_termination(queries: Sequence[StreamingQuery], seconds: float) -> bool:
    """Wait up to `seconds` and return whether any query terminated, raising its exception if it failed."""
    return any(query.awaitTermination(seconds / len(queries)) for query in queries)


def ingest_topics(
    order_messages: DataFrame,
    restock_messages: DataFrame,
    histories: Histories,
    interval: str | None = None,
) -> None:
    """Ingest the available messages from both topics. With an `interval`, run until a query terminates."""
    with _run_ingest_streams(
        order_messages, restock_messages, histories, interval
    ) as queries:
        if interval is None:
            for query in queries:
                query.awaitTermination()
        else:
            while not _await_any_termination(queries, REFRESH_SECONDS):
                continue


class IncrementalSummary:
    """Facts aggregated at one grain over a full history table, updated incrementally from new appends."""

    def __init__(
        self,
        path: str,
        grain: Grain,
        history: HistoryTable,
        to_facts: Callable[[DataFrame], DataFrame],
    ):
        self.table = VersionedTable(history.spark, f"{path}/{grain.name}")
        self.grain = grain
        self.history = history
        self.to_facts = to_facts

    def up_to(self, history_head: Commit) -> DataFrame:
        """Update the summary through `history_head` and return it. It may contain multiple rows per key."""
        head = self.table.head()
        progress = SourceProgress("history", history_head.version)
        if not head.covers(progress):
            new_rows = self.history.arrivals(
                history_head, after=head.positions.get(progress.source, 0)
            )
            new_facts = self.grain.summarize(self.to_facts(new_rows))
            if head.recent_versions < MAX_SUMMARY_VERSIONS:
                self.table.append(new_facts, progress)
            else:
                self.table.replace(
                    self.grain.summarize(self.table.read().unionByName(new_facts)),
                    progress,
                )
        return self.table.read()


class LiveDashboard:
    """Ingests both topics and incrementally refreshes all reports over the full history.

    Ingestion runs independently of the refresh, so a slow or failing report never blocks it.
    """

    def __init__(self, spark: SparkSession, output: str, database: str | None = None):
        self.histories = Histories(spark, f"{output}/histories")
        self.dashboard = Dashboard(spark, f"{output}/dashboard", database)
        make_summary = partial(IncrementalSummary, f"{output}/summaries")
        self._summaries = {
            grain: make_summary(grain, self.histories.orders, order_facts)
            for grain in ORDER_GRAINS
        }
        self._summaries[RESTOCKS_BY_PRODUCT] = make_summary(
            RESTOCKS_BY_PRODUCT, self.histories.restocks, restock_facts
        )
        self._published: dict[HistoryTable, Commit] = {}

    def run(
        self,
        order_messages: DataFrame,
        restock_messages: DataFrame,
        seconds: int = REFRESH_SECONDS,
    ) -> None:
        """Ingest continuously and refresh every `seconds`, until a query is stopped or fails."""
        with _run_ingest_streams(
            order_messages, restock_messages, self.histories, f"{seconds} seconds"
        ) as queries:
            while not _await_any_termination(queries, seconds):
                self.refresh()

    def catch_up(self, order_messages: DataFrame, restock_messages: DataFrame) -> bool:
        """Ingest all available messages, then call `refresh` once and return its result."""
        ingest_topics(order_messages, restock_messages, self.histories)
        return self.refresh()

    def refresh(self) -> bool:
        """Refresh the reports and return whether they are up to date. Errors are logged, not raised."""
        try:
            heads = {
                history: history.head()
                for history in (self.histories.orders, self.histories.restocks)
            }
            if heads != self._published:
                failed_reports = self.dashboard.publish(
                    partial(self._summary_at, heads)
                )
                self._published = {} if failed_reports else heads
        except Exception:
            log.exception(
                "The dashboard could not be refreshed; the next refresh will try again"
            )
            return False
        return heads == self._published

    def _summary_at(
        self, heads: Mapping[HistoryTable, Commit], grain: Grain
    ) -> DataFrame:
        summary = self._summaries[grain]
        return summary.up_to(heads[summary.history])
