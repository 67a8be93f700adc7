"""Queries that run the operators on a data directory's `documents` and `pages` tables with production settings."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import warc
from ordermill.llm.exact_copies import find_exact_duplicates
from ordermill.llm.expressions import null_to_empty, collapse_whitespace
from ordermill.llm.katz import score_corpus
from ordermill.llm.mixing import plan_mix
from ordermill.llm.near_copies import find_near_duplicates
from ordermill.llm.packing import pack_pieces
from ordermill.llm.passages import find_passages
from ordermill.llm.quality import evaluate_documents
from ordermill.llm.secret_scan import KNOWN_PATTERNS, find_secrets
from ordermill.llm.tokens import tokenize_pieces
from ordermill.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from ordermill.schemas import TEXT, struct_of
from ordermill.session import create_literal_df
from ordermill.sources.scratch import create_scratch_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
# WARC requires a capture timestamp, which pages don't have.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

EXACT_COPIES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, a.host, a.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM rules r
    WHERE ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1
) best ON true
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, replacing its token IDs with a checksum.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_pieces(docs, tokenizer_path, END_ID, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 4,096-token sequences as possible."""
    return sequence_layout(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its source pass the rules."""
    short_or_repetitive = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    )
    return evaluate_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        short_or_repetitive.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = create_literal_df(
        spark, URL_RULES, struct_of(host=TEXT, path=TEXT, verdict=TEXT)
    )
    return apply_url_rules(
        read_pages(spark, data_dir).select("page_id", "url"), rules
    ).drop("url")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, with a checksum of the text."""
    checksum = F.sha2(collapse_whitespace(null_to_empty("text")), 256).alias(
        "text_sha256"
    )
    duplicates = find_exact_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text", checksum),
        ["text_sha256"],
    )
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passage duplicated from an earlier document, with its word offsets in both documents."""
    return find_passages(read_documents(spark, data_dir)).drop("row_hash")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets in each document, with counts and a checksum for those matching a known pattern.

    Spans for known patterns cover the whole match, so an assignment's span starts at the variable name.
    """
    patterns = [replace(pattern, whole_match=True) for pattern in KNOWN_PATTERNS]
    known_kinds = [pattern.kind for pattern in patterns]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_secrets(read_documents(spark, data_dir), patterns).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with source weights cycling through 1, 2 and 3."""
    mix = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    archive_dir = f"{create_scratch_dir(spark, 'warc')}/archives"
    warc.write_archives(read_pages(spark, data_dir), archive_dir, UNKNOWN_DATE)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the documents."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    return score_corpus(read_documents(spark, data_dir), ~held_out).withColumnRenamed(
        "unigram_score", "base_score"
    )
