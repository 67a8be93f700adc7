"""Prepare a text corpus on Spark, one step per command.

Each command writes a new output folder atomically. After a failure, resume the pipeline from the
first command whose output is missing.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.exact_copies import drop_exact_duplicates
from ordermill.llm.katz import train_model
from ordermill.llm.katz_files import load_model, save_model
from ordermill.llm.mixing import mix_sources
from ordermill.llm.near_copies import drop_near_duplicates
from ordermill.llm.packing import assemble_sequences, pack_pieces
from ordermill.llm.passages import SeedConfig, find_passages, remove_passages
from ordermill.llm.quality import filter_by_quality
from ordermill.llm.secret_scan import find_secrets
from ordermill.llm.storage import new_folder
from ordermill.llm.tokens import tokenize_pieces
from ordermill.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from ordermill.llm.warc import read_archives, write_archives
from ordermill.session import build_session
from ordermill.sources.scratch import scratch_scope

Command = Callable[[SparkSession, argparse.Namespace], None]
Step = Callable[[SparkSession, argparse.Namespace], DataFrame]

_HELP = {
    "documents": "Parquet table with doc_id and text",
    "pages": "Parquet table with page_id, url and html",
    "rules": "CSV file with the columns host, path and verdict",
    "tokenizer": "JSON file of the tokenizers library",
    "model": "output folder of the train-model command",
    "archives": "folder of .warc.gz files",
    "output": "new folder for the result",
}


def _filter_quality(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep documents that pass the quality rules, excluding hosts with mostly low-quality content."""
    return filter_by_quality(spark.read.parquet(args.documents), host=args.host_column)


def _drop_copies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return drop_exact_duplicates(spark.read.parquet(args.documents))


def _drop_near_copies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop near duplicates, keeping one document per cluster."""
    return drop_near_duplicates(
        spark.read.parquet(args.documents), args.threshold, args.shingle_words
    )


def _remove_passages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove passages duplicated from an earlier document. Run drop-copies first."""
    docs = spark.read.parquet(args.documents)
    return remove_passages(
        docs, find_passages(docs, SeedConfig(min_words=args.min_words))
    )


def _find_secrets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the type and location of each secret, omitting its value."""
    return find_secrets(spark.read.parquet(args.documents)).select(
        "doc_id", F.inline("secrets")
    )


def _filter_urls(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep pages whose URL is allowed by the rules."""
    rules = spark.read.csv(args.rules, header=True, mode="FAILFAST")
    return apply_url_rules(spark.read.parquet(args.pages), rules, args.default).where(
        F.col("verdict") == ALLOW
    )


def _mix(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Downsample or upsample documents to match the given source weights."""
    return mix_sources(
        spark.read.parquet(args.documents),
        dict(args.weight),
        args.budget,
        args.max_epochs,
        args.seed,
    )


def _pack(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces = tokenize_pieces(
        spark.read.parquet(args.documents), args.tokenizer, args.end_id, args.length
    )
    return assemble_sequences(pack_pieces(pieces, args.length))


def _train_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a Katz backoff model on all documents and save it."""
    save_model(train_model(spark.read.parquet(args.documents), args.order), args.output)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute each document's log10 probability under a saved model."""
    return load_model(spark, args.model).score(spark.read.parquet(args.documents))


def _write_warc(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write pages to WARC archives, deduplicating identical payloads."""
    write_archives(spark.read.parquet(args.pages), args.output, args.date)


def _read_warc(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read WARC archives into a table of records."""
    return read_archives(spark, args.archives)


def _with_parquet_output(step: Step) -> Command:
    @wraps(step)
    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        with new_folder(spark, args.output) as folder:
            folder.writer(step(spark, args)).save(format="parquet")

    return run


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill.llm", description=__doc__)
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
        name: str, handler: Command, *inputs: str, **defaults: float | str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*inputs, "output"):
            subparser.add_argument(argument, help=_HELP[argument])
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        return subparser

    add_command(
        "filter-quality",
        _with_parquet_output(_filter_quality),
        "documents",
        host_column="source",
    )
    add_command("drop-copies", _with_parquet_output(_drop_copies), "documents")
    add_command(
        "drop-near-copies",
        _with_parquet_output(_drop_near_copies),
        "documents",
        threshold=0.75,
        shingle_words=5,
    )
    add_command(
        "remove-passages",
        _with_parquet_output(_remove_passages),
        "documents",
        min_words=SeedConfig.min_words,
    )
    add_command("find-secrets", _with_parquet_output(_find_secrets), "documents")
    urls_parser = add_command(
        "filter-urls", _with_parquet_output(_filter_urls), "pages", "rules"
    )
    urls_parser.add_argument(
        "--default",
        choices=(ALLOW, BLOCK),
        default=ALLOW,
        help="verdict where no rule fits",
    )

    mix_parser = add_command(
        "mix", _with_parquet_output(_mix), "documents", budget=1.0, max_epochs=3, seed=0
    )
    mix_parser.add_argument(
        "--weight",
        type=_parse_weight,
        action="append",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    pack_parser = add_command(
        "pack", _with_parquet_output(_pack), "documents", "tokenizer", length=4096
    )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="token that ends each document"
    )

    add_command("train-model", _train_model, "documents", order=3)
    add_command("score", _with_parquet_output(_score), "documents", "model")
    warc_parser = add_command("write-warc", _write_warc, "pages")
    warc_parser.add_argument(
        "--date", required=True, help="time of capture, such as 2024-05-01T00:00:00Z"
    )
    add_command("read-warc", _with_parquet_output(_read_warc), "archives")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Runs one command and cleans up its intermediate tables."""
    args = _build_parser().parse_args(argv)
    with scratch_scope():
        args.run(build_session(settings=dict(args.conf)), args)
