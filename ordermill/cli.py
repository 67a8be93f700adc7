"""Run the shop's jobs and queries on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.operators.catalog import Tariffs
from ordermill.operators.ledger import SHOP_POLICY, RestockPolicy
from ordermill.operators.messages import ORDERS, RESTOCKS, Topic
from ordermill.plans.catalog import (
    CatalogFolder,
    prepare_catalog_from_folder,
    upsert_catalog,
)
from ordermill.plans.dashboard import Dashboard
from ordermill.plans.fulfilment import Fulfilment, saved_catalog
from ordermill.plans.histories import Histories, republish
from ordermill.plans.incremental import DailyMetrics, ProductSales
from ordermill.plans.logs import ImportedLogs, export_log
from ordermill.plans.mart import SalesMart
from ordermill.plans.shop import ShopPipeline
from ordermill.queries.index import all_queries
from ordermill.session import build_session
from ordermill.sources.csv_files import (
    CATALOG_CSV,
    SHIP_MODES_CSV,
    SHIP_TYPES_CSV,
    CsvExporter,
    DimensionCsvSpec,
    read_dimension,
)
from ordermill.sources.history import OrderHistoryTable, RestockHistoryTable
from ordermill.sources.topics import Broker, FileBroker, KafkaBroker
from ordermill.streaming.live_tables import LIVE_TABLES
from ordermill.streaming.services import (
    REFRESH_SECONDS,
    LiveDashboard,
    ingest_topics,
    start_fulfilment,
)

_KAFKA_SCHEME = "kafka://"
_HELP = {
    "workbooks": "folder of .xlsx files",
    "sales": "Parquet table of sales lines",
    "requests": "Parquet table of order requests",
    "catalog": "catalog as Parquet, or as CSV if the path ends in .csv",
    "ship_modes": "ship-mode tariff as Parquet or .csv",
    "ship_types": "ship-type tariff as Parquet or .csv",
    "fulfilment": "output folder of the fulfil command",
    "topics": f"folder of topics, or {_KAFKA_SCHEME}HOST:PORT",
    "histories": "folder of both stored histories",
    "logs": "folder of CSV history files",
    "order_logs": "folder of CSV order histories",
    "restock_logs": "folder of CSV restock histories",
    "new_orders": "Parquet table of orders; those loaded before are passed over",
    "orders": "order history: a stored one, or plain Parquet",
    "restocks": "restock history: a stored one, or plain Parquet",
    "table": "one of: %(choices)s",
    "followed": "output folder of the follow command",
    "name": "one of the queries below",
    "data_dir": "folder of input tables, each named NAME.parquet",
    "output": "folder for the job's results and progress",
}
_CHOICES = {"table": list(LIVE_TABLES), "name": list(all_queries())}

# A command returns an error message on partial failure.
Command = Callable[[SparkSession, argparse.Namespace], str | None]


def _prepare_catalog(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Turn sales workbooks into the catalog and both tariffs, as CSV."""
    is_complete = prepare_catalog_from_folder(spark, args.workbooks, args.output)
    return None if is_complete else "The ship-mode tariff was withheld"


def _update_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge prices and limits from sales into the saved catalog, keeping its stock."""
    upsert_catalog(
        saved_catalog(spark, args.fulfilment),
        _read_parquet(spark, args.sales, "past_sales"),
    )


def _export_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the saved catalog, with its current stock, as CSV."""
    CatalogFolder(spark, args.output).write_catalog(
        saved_catalog(spark, args.fulfilment).read()
    )


def _fulfil(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve new order requests and publish order and restock events."""
    catalog = _read_dimension(spark, args.catalog, CATALOG_CSV)
    broker = _create_broker(spark, args.topics) if args.topics else None
    policy = RestockPolicy(args.reorder_factor, args.lot_factor)
    fulfilment = Fulfilment(
        args.output, catalog, _read_tariffs(spark, args), broker, policy
    )
    if args.edit:
        fulfilment.apply_edit(_read_dimension(spark, args.edit, CATALOG_CSV))
    if args.stream or args.every:
        read_options = {"maxFilesPerTrigger": args.max_batch} if args.max_batch else {}
        requests = (
            spark.readStream.schema(schemas.ORDER_REQUEST_SCHEMA)
            .options(**read_options)
            .parquet(args.requests)
        )
        start_fulfilment(
            requests, fulfilment, _get_trigger_interval(args)
        ).awaitTermination()
    else:
        fulfilment.run(_read_parquet(spark, args.requests, "order_requests"))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append both topics to the histories, and quarantine invalid messages."""
    ingest_topics(
        *_subscribe_to_topics(spark, args),
        Histories(spark, args.histories),
        _get_trigger_interval(args),
    )


def _import_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append finished CSV history files to a stored history, each record once."""
    _poll_logs(
        spark,
        args.logs,
        RESTOCKS if args.restocks else ORDERS,
        args.histories,
        finished=True,
    )


def _follow_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the records that growing CSV histories have completed since the last run."""
    _poll_logs(spark, args.order_logs, ORDERS, args.histories, args.finished)
    _poll_logs(spark, args.restock_logs, RESTOCKS, args.histories, args.finished)


def _poll_logs(
    spark: SparkSession, folder: str, topic: Topic, histories: str, finished: bool
) -> None:
    imported_logs = ImportedLogs(
        spark, f"{histories}/imports/{topic.name}", topic.record
    )
    imported_logs.add_folder(folder, finished)
    imported_logs.append_to(Histories(spark, histories).of(topic))


def _export_logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export both histories as CSV, in arrival order."""
    for name, history in zip(
        ("orders", "restocks"), _read_histories(spark, args), strict=True
    ):
        export_log(history, name, CsvExporter(spark, args.output))


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append quarantined orders whose only fault is a quoted number. Ingestion must be paused."""
    Histories(spark, args.histories).recover_orders()


def _republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send both histories to the topics, to fill a new consumer. A later run sends only what was added."""
    republish(
        *_read_histories(spark, args), _create_broker(spark, args.topics), args.outbox
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the histories' recent appends now, rather than when they are due. Ingestion must be paused."""
    histories = Histories(spark, args.histories)
    histories.orders.compact()
    histories.restocks.compact()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Rebuild and publish all sixteen reports."""
    return _format_failed_reports(
        Dashboard(spark, args.output, args.database).refresh(
            *_read_histories(spark, args)
        )
    )


def _top_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new and late orders into the stored product sales and daily figures, and export both as CSV."""
    orders = Histories(spark, args.histories).orders
    exporter = CsvExporter(spark, f"{args.output}/csv")
    for name, report_cls in {
        "sales_by_product": ProductSales,
        "daily_figures": DailyMetrics,
    }.items():
        report = report_cls(spark, f"{args.output}/tables/{name}")
        report.catch_up(orders)
        exporter.replace(name, report.read().orderBy(*report.grain.keys))


def _load_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new orders to a fact table with client, product and checkout dimensions."""
    SalesMart(spark, args.output).load(
        _read_parquet(spark, args.new_orders, "order_history")
    )


def _live(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Ingest both topics and refresh all reports on a timer."""
    service = LiveDashboard(spark, args.output, args.database)
    streams = _subscribe_to_topics(spark, args)
    if args.once:
        return None if service.catch_up(*streams) else "The dashboard is not up to date"
    return service.run(*streams, seconds=args.every)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one live table current from the topics."""
    broker = _create_broker(spark, args.topics, args.max_batch)
    LIVE_TABLES[args.table].start(
        spark, args.output, broker, _get_trigger_interval(args)
    ).awaitTermination()


def _export_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a live table as CSV. Its stream may keep running."""
    CsvExporter(spark, args.output).replace(
        args.table, LIVE_TABLES[args.table].open(spark, args.followed).read()
    )


def _shop(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Run everything from past sales and requests to the published reports."""
    sales = _read_parquet(spark, args.sales, "past_sales")
    requests = _read_parquet(spark, args.requests, "order_requests")
    return _format_failed_reports(
        ShopPipeline(args.output, _read_tariffs(spark, args), args.database).run(
            sales, requests
        )
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or save them all."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[table]).parquet(path)


def _read_histories(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return OrderHistoryTable.rows_in(spark, args.orders), RestockHistoryTable.rows_in(
        spark, args.restocks
    )


def _read_dimension(
    spark: SparkSession, path: str, spec: DimensionCsvSpec
) -> DataFrame:
    if path.rstrip("/").lower().endswith(".csv"):
        return read_dimension(spark, path, spec)
    return spark.read.schema(spec.schema).parquet(path)


def _read_tariffs(spark: SparkSession, args: argparse.Namespace) -> Tariffs:
    ship_modes = _read_dimension(spark, args.ship_modes, SHIP_MODES_CSV)
    return Tariffs(ship_modes, _read_dimension(spark, args.ship_types, SHIP_TYPES_CSV))


def _create_broker(
    spark: SparkSession, address: str, max_batch: int | None = None
) -> Broker:
    if address.startswith(_KAFKA_SCHEME):
        return KafkaBroker(spark, address.removeprefix(_KAFKA_SCHEME), max_batch)
    return FileBroker(spark, address, max_batch)


def _subscribe_to_topics(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    broker = _create_broker(spark, args.topics, args.max_batch)
    return broker.subscribe(ORDERS), broker.subscribe(RESTOCKS)


def _get_trigger_interval(args: argparse.Namespace) -> str | None:
    return f"{args.every} seconds" if args.every else None


def _format_failed_reports(names: Sequence[str]) -> str | None:
    return (
        f"These reports could not be published: {', '.join(names)}" if names else None
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _format_query_list() -> str:
    return "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in all_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *arguments: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(
                argument,
                choices=_CHOICES.get(argument),
                metavar=argument,
                help=_HELP[argument],
            )
        return command

    add_command("prepare-catalog", _prepare_catalog, "workbooks", "output")
    add_command("update-catalog", _update_catalog, "sales", "fulfilment")
    add_command("export-catalog", _export_catalog, "fulfilment", "output")

    fulfil = add_command(
        "fulfil", _fulfil, "requests", "catalog", "ship_modes", "ship_types", "output"
    )
    fulfil.add_argument("--topics", help=f"{_HELP['topics']} (default: OUTPUT/topics)")
    fulfil.add_argument(
        "--edit",
        metavar="CATALOG",
        help="hand-edited catalog that replaces the saved one, once",
    )
    fulfil.add_argument(
        "--stream", action="store_true", help="read the requests as a stream of files"
    )
    fulfil.add_argument(
        "--reorder-factor", type=int, default=SHOP_POLICY.reorder_factor, metavar="N"
    )
    fulfil.add_argument(
        "--lot-factor", type=int, default=SHOP_POLICY.lot_factor, metavar="N"
    )
    ingest = add_command("ingest", _ingest, "topics", "histories")
    follow = add_command("follow", _follow, "table", "topics", "output")
    add_command("export-live", _export_live, "table", "followed", "output")
    for command in (fulfil, ingest, follow):
        command.add_argument(
            "--every",
            type=int,
            metavar="SECONDS",
            help="keep running, with a batch this often",
        )

    import_logs = add_command("import-logs", _import_logs, "logs", "histories")
    import_logs.add_argument(
        "--restocks", action="store_true", help="the files hold restocks, not orders"
    )
    follow_logs = add_command(
        "follow-logs", _follow_logs, "order_logs", "restock_logs", "histories"
    )
    follow_logs.add_argument(
        "--finished",
        action="store_true",
        help="writing has ended: take unterminated records too",
    )
    add_command("export-logs", _export_logs, "orders", "restocks", "output")
    add_command("recover", _recover, "histories")
    republish_parser = add_command(
        "republish", _republish, "orders", "restocks", "topics"
    )
    republish_parser.add_argument(
        "--outbox",
        metavar="FOLDER",
        help="where to record what was sent; needed with Kafka",
    )
    add_command("compact", _compact, "histories")

    add_command("load-mart", _load_mart, "new_orders", "output")
    add_command("top-up", _top_up, "histories", "output")
    refresh = add_command("refresh", _refresh, "orders", "restocks", "output")
    live = add_command("live", _live, "topics", "output")
    live.add_argument(
        "--every",
        type=int,
        default=REFRESH_SECONDS,
        metavar="SECONDS",
        help="default: %(default)s",
    )
    live.add_argument(
        "--once", action="store_true", help="work off what has arrived, refresh and end"
    )
    shop = add_command(
        "shop", _shop, "sales", "requests", "ship_modes", "ship_types", "output"
    )
    for command in (fulfil, ingest, follow, live):
        command.add_argument(
            "--max-batch",
            type=int,
            metavar="N",
            help="most files, or Kafka messages, in a batch",
        )
    for command in (refresh, live, shop):
        command.add_argument(
            "--database",
            help="existing database in which to publish each report as a view",
        )

    query = add_command("query", _query, "name", "data_dir")
    query.epilog, query.formatter_class = (
        _format_query_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "--save", metavar="PATH", help="new folder to write the result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on partial failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if error_message := args.run(build_session(settings=dict(args.conf)), args):
        logging.getLogger(__name__).error(error_message)
    return 1 if error_message else 0
