"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each pass splits every group by the next chunk of bytes (the radix
digit). A document is resolved once it is the only member of its group or the group's text is fully
consumed, so equality is decided by comparing bytes and never by a hash.

Most documents are unique within the first 64 bytes. Only the rest enter the next pass, with the consumed
prefix removed. The chunk size grows 16x per pass, so a megabyte takes five passes.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.expressions import null_to_empty, collapse_whitespace
from ordermill.llm.rows import (
    PASSTHROUGH_COLUMN,
    id_sort_key,
    pack_passthrough,
    row_hash,
    select_rows_by_decisions,
    unpack_passthrough,
)
from ordermill.llm.storage import store, store_briefly
from ordermill.operators.skew import HotKeys

_BUCKET_KEY = ["group", "digit"]
_RESULT_COLUMNS = ("row_hash", "keep_id", "group_size", "kept")
_CHUNK_GROWTH_FACTOR = 16
_MAX_CHUNK_BYTES = 4 << 20


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), initial_chunk_bytes: int = 64
) -> DataFrame:
    """Returns one row per document: `doc_id`, the `carry` columns, `row_hash`, `keep_id`, `group_size` and `kept`.

    Texts are compared after collapsing each run of whitespace to one space; null is treated as empty.
    Exactly one row per duplicate group is marked `kept`: the one with the smallest `doc_id`, which is
    the group's `keep_id`. Null IDs sort last, and ties keep a single row even if the rows are identical.
    """
    text = collapse_whitespace(null_to_empty("text")).cast("binary").alias("rest")
    pending_df = docs.select(
        pack_passthrough(["doc_id", *carry]), "doc_id", row_hash(docs), text
    )
    pending_df = pending_df.withColumns(
        dict.fromkeys(("row", "group"), F.lit(0).cast("long"))
    )

    resolved_dfs: list[DataFrame] = []
    chunk_bytes = initial_chunk_bytes
    with ExitStack() as stack:
        while not resolved_dfs or not pending_df.isEmpty():
            # Tie-breaking row IDs are assigned on first materialization, so no duplicate group can resolve before that.
            with _split_groups(
                pending_df, chunk_bytes, may_end=bool(resolved_dfs)
            ) as split_df:
                split_df = stack.enter_context(store_briefly(split_df))
            resolved_dfs.append(
                split_df.where("settled").select(PASSTHROUGH_COLUMN, *_RESULT_COLUMNS)
            )
            pending_df = split_df.where(~F.col("settled"))
            chunk_bytes = min(chunk_bytes * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES)
        return unpack_passthrough(
            store(reduce(DataFrame.unionByName, resolved_dfs)), *_RESULT_COLUMNS
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Returns the rows that `find_exact_duplicates` marks as `kept`, with all their original columns."""
    return select_rows_by_decisions(
        docs, find_exact_duplicates(docs), F.count_if("kept")
    )


@contextmanager
def _split_groups(
    df: DataFrame, chunk_bytes: int, may_end: bool
) -> Iterator[DataFrame]:
    """Splits each group by its next chunk of bytes. Counts buckets before the shuffle and salts the hot keys."""
    df = df.select(
        PASSTHROUGH_COLUMN,
        "doc_id",
        "row_hash",
        "row",
        "group",
        F.substring("rest", 1, chunk_bytes).alias("digit"),
        F.substr("rest", F.lit(chunk_bytes + 1)).alias("rest"),
    )
    sort_key = id_sort_key("doc_id", "row_hash", "row")
    buckets = df.groupBy(*_BUCKET_KEY).agg(
        F.count("*").alias("members"), F.min(sort_key).alias("first")
    )
    with store_briefly(
        buckets.where("members > 1").withColumn(
            "bucket", F.monotonically_increasing_id()
        )
    ) as shared_buckets:
        hot_keys = HotKeys.measure(shared_buckets, _BUCKET_KEY, weight="members")
        is_unique = F.col("bucket").isNull()
        is_resolved = is_unique | ((F.length("digit") < chunk_bytes) & F.lit(may_end))
        # Force a sort-merge join: similar chunks compress arbitrarily well, so file size doesn't bound broadcast size.
        yield hot_keys.salted_join(
            df, shared_buckets.hint("merge"), salt=["row_hash", "row"], how="left"
        ).select(
            PASSTHROUGH_COLUMN,
            "doc_id",
            "row_hash",
            F.monotonically_increasing_id().alias("row"),
            F.col("bucket").alias("group"),
            F.when(~is_resolved, F.col("rest")).alias("rest"),
            is_resolved.alias("settled"),
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("first.doc_id"))
            .alias("keep_id"),
            F.coalesce("members", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("first.row") == F.col("row"))).alias("kept"),
        )
