"""Select unprocessed rows, including late arrivals, for incremental loads."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordermill.sources.scratch import materialize
from ordermill.sources.stored import SourceProgress, VersionedTable


def select_new_rows(
    df: DataFrame,
    table: VersionedTable,
    source: str,
    processed_df: DataFrame | None = None,
) -> tuple[DataFrame, SourceProgress] | None:
    """Return unprocessed rows from `source`, deduplicated by `seq`, and the progress to commit with them.

    Rows above the table's high-water mark need no further checks. The rest are reconciled with the same
    `seq` range of `processed_df` (by default the table itself): first by count and checksum, then by an
    anti join only if a mismatch suggests late arrivals. Return None if there are no new rows.
    """
    seq = F.col("seq")
    high_water_mark = table.head().positions.get(source)
    is_above_mark = F.lit(True) if high_water_mark is None else seq > high_water_mark
    seq_counts = df.groupBy("seq").count()
    stats = seq_counts.agg(
        F.max(seq).alias("highest"),
        F.max("count").alias("most_repeats"),
        F.count_if(seq.isNull()).alias("unnumbered"),
        F.count_if(is_above_mark).alias("beyond"),
        *_controls(F.when(~is_above_mark, seq)),
    ).first()
    if stats.unnumbered:
        raise ValueError(f"Rows for {table.folder.path} have no seq")

    new_dfs = [df.where(is_above_mark)] if stats.beyond else []
    if stats.rows and (
        late_seqs := _find_late_arrivals(
            seq_counts.where(~is_above_mark),
            table.read() if processed_df is None else processed_df,
            stats,
        )
    ):
        new_dfs.append(df.where(~is_above_mark).join(late_seqs, "seq", "left_semi"))
    if not new_dfs:
        return None
    new_rows = reduce(DataFrame.unionByName, new_dfs)
    progress = SourceProgress(
        source, stats.highest if stats.beyond else high_water_mark, is_new=True
    )
    return (
        materialize(new_rows.dropDuplicates(["seq"]))
        if stats.most_repeats > 1
        else new_rows
    ), progress


def _controls(seq: Column) -> list[Column]:
    checksum = F.bit_xor(F.when(seq.isNotNull(), F.xxhash64(seq)))
    return [
        F.count(seq).alias("rows"),
        F.min(seq).alias("low"),
        F.max(seq).alias("high"),
        checksum.alias("checksum"),
    ]


def _find_late_arrivals(
    incoming_seqs: DataFrame, processed_df: DataFrame, incoming_stats: Row
) -> DataFrame | None:
    processed_seqs = processed_df.where(
        F.col("seq").between(incoming_stats.low, incoming_stats.high)
    ).select("seq")
    expected_stats = processed_seqs.agg(*_controls(F.col("seq"))).first().asDict()
    if expected_stats.items() <= incoming_stats.asDict().items():
        return None
    late_seqs = materialize(
        incoming_seqs.select("seq").join(processed_seqs, "seq", "left_anti")
    )
    return None if late_seqs.isEmpty() else late_seqs
