"""Skew-aware joins and ordered windows that stay parallel when one key dominates a table.

`Window.partitionBy(key)` sends all of a key's rows to one task. Here the rows of each hot key are
split into contiguous slices instead. Windows run within a slice, and a one-row summary per slice
propagates running aggregates across slice boundaries. Other keys are not split and use slice 0.

Slice boundaries affect only load balancing, never the results.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from types import MappingProxyType

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordermill.functions.nulls import null_to_zero
from ordermill.operators.sizes import estimated_bytes, fits_broadcast
from ordermill.session import cached, get_shuffle_partitions
from ordermill.sources.scratch import materialize

NamedColumns = Mapping[str, Column]

SLICE = "slice"

_NO_COLUMNS: NamedColumns = MappingProxyType({})
_SLICES_PER_TASK = 4
_PROBES_PER_SLICE = 200
_FEWEST_PROBES_PER_SLICE = 20
_ESTIMATED_ROW_BYTES = 32
_BOUNDARY_TOLERANCE = 0.1


def _digest(keys: Sequence[str]) -> Column:
    """Return a hash of the key, truncated so that a double represents it exactly."""
    return (F.shiftright(F.xxhash64(*keys), 12) if keys else F.lit(0)).alias("digest")


def _target_slice_count(rows: DataFrame) -> int:
    return _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. `spans` maps each key's hash to its range of slice numbers.

    A key is hot if it exceeds a quarter of an average task's rows, and gets one slice per such quarter.
    Hot keys therefore total at most eight slices per shuffle partition. This bounds both the data
    collected to the driver and the replication in `join`, regardless of table size.
    """

    keys: list[str]
    spans: Mapping[int, range]

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> HotKeys:
        """Detect hot keys by row count. Pass one row per key, with its count in `weight`, to avoid a shuffle."""
        counts = (
            rows.select(_digest(keys), weight)
            if weight
            else rows.groupBy(_digest(keys)).count()
        )
        sizes = counts.toDF("digest", "size")
        slice_size = F.greatest(
            sizes.select(F.sum("size")).scalar() / _target_slice_count(rows), F.lit(1)
        )
        hot_keys = (
            sizes.select("digest", F.ceil(F.col("size") / slice_size).alias("slices"))
            .where("slices > 1")
            .collect()
        )
        return cls(
            list(keys),
            {digest: range(1, num_slices + 1) for digest, num_slices in hot_keys},
        )

    @property
    def slices(self) -> int:
        """The total number of slices across all hot keys."""
        return sum(map(len, self.spans.values()))

    @cached_property
    def is_hot(self) -> Column:
        return (
            _digest(self.keys).isin(sorted(self.spans)) if self.spans else F.lit(False)
        )

    def copies(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per slice of its key."""
        entries = (
            f"{digest}L, array({span[0]}, {span[-1]})"
            for digest, span in sorted(self.spans.items())
        )
        bounds = F.expr(f"map({', '.join(entries)})").cast("map<long,array<int>>")[
            _digest(self.keys)
        ]
        slices = F.when(self.is_hot, F.sequence(bounds[0], bounds[1])).otherwise(
            F.array(F.lit(0))
        )
        return lookup_df.withColumn(SLICE, F.explode(slices))

    def join(self, sliced_df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Run an inner, left, semi or anti join, replicating `lookup_df` rows to each slice of a hot key."""
        if not self.spans or fits_broadcast(lookup_df):
            return sliced_df.join(lookup_df, self.keys, how)
        return sliced_df.join(self.copies(lookup_df), [*self.keys, SLICE], how)

    def salted_join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        salt: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join unordered rows as `join` does, assigning slices by a hash of the `salt` columns."""
        if not self.spans:
            return rows.join(lookup_df, self.keys, how)
        digests_by_count = defaultdict(list)
        for digest, span in sorted(
            self.spans.items(), key=lambda entry: (-len(entry[1]), entry[0])
        ):
            digests_by_count[len(span)].append(digest)
        num_slices = F.coalesce(
            *(
                F.when(F.col(SLICE).isin(digests), count)
                for count, digests in digests_by_count.items()
            )
        )
        slice_id = F.when(
            self.is_hot, F.pmod(F.xxhash64(*salt), num_slices).cast("int") + 1
        )
        salted_df = rows.withColumn(SLICE, _digest(self.keys)).withColumn(
            SLICE, null_to_zero(slice_id)
        )
        renumbered = replace(
            self,
            spans={
                digest: range(1, len(span) + 1) for digest, span in self.spans.items()
            },
        )
        return renumbered.join(salted_df, lookup_df, how).drop(SLICE)


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame whose `slice` column is non-decreasing within each key when sorted by `order`."""

    rows: DataFrame
    hot: HotKeys
    order: list[str]

    @property
    def group(self) -> list[str]:
        """The columns that identify one slice of one key."""
        return [*self.hot.keys, SLICE] if self.hot.slices else self.hot.keys

    @property
    def within_slice(self) -> WindowSpec:
        """The window over the rows of one slice. Apply it to `partitioned()`."""
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def partitioned(self) -> DataFrame:
        """Repartition the rows by key and slice, even if they are already partitioned by key."""
        return self.rows.repartition(*self.group)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SlicedFrame:
        """Apply a transformation, which must preserve the key, order and slice columns."""
        return replace(self, rows=func(self.rows))

    def where(self, condition: Column) -> SlicedFrame:
        return replace(self, rows=self.rows.where(condition))

    def join(self, lookup_df: DataFrame, how: str = "inner") -> SlicedFrame:
        """Join on the key. Subsequent windows reuse the join's partitioning."""
        return replace(self, rows=self.hot.join(self.rows, lookup_df, how))

    def with_running(
        self,
        sums: NamedColumns = _NO_COLUMNS,
        minima: NamedColumns = _NO_COLUMNS,
        maxima: NamedColumns = _NO_COLUMNS,
    ) -> DataFrame:
        """Add running sums, minima and maxima per key, up to and including the current row."""
        agg_funcs = (
            dict.fromkeys(sums, F.sum)
            | dict.fromkeys(minima, F.min)
            | dict.fromkeys(maxima, F.max)
        )
        values = {
            **{name: null_to_zero(value) for name, value in sums.items()},
            **minima,
            **maxima,
        }
        aggregates = {
            name: agg_func(values[name]) for name, agg_func in agg_funcs.items()
        }
        running_window = self.within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        rows = self.partitioned().withColumns(
            {name: column.over(running_window) for name, column in aggregates.items()}
        )
        if not self.hot.slices:
            return rows

        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover = {
            name: agg_func(name).over(preceding_window)
            for name, agg_func in agg_funcs.items()
        }
        combined = {
            name: F.col(name) + null_to_zero(F.col("carried")[name]) for name in sums
        }
        combined |= {name: F.least(name, F.col("carried")[name]) for name in minima}
        combined |= {name: F.greatest(name, F.col("carried")[name]) for name in maxima}
        return (
            self._with_carried(rows, aggregates, carryover)
            .withColumns(combined)
            .drop("carried")
        )

    def with_previous(self, *columns: str) -> DataFrame:
        """Add `previous`, a struct of `columns` from the key's preceding row, or null for its first row."""
        values = F.struct(*columns)
        rows = self.partitioned().withColumn(
            "previous", F.lag(values).over(self.within_slice)
        )
        if not self.hot.slices:
            return rows

        aggregates = {"last": F.max_by(values, F.struct(*self.order))}
        rows = self._with_carried(
            rows, aggregates, {"previous": F.lag("last").over(self._across_slices())}
        )
        return rows.withColumn(
            "previous", F.coalesce("previous", "carried.previous")
        ).drop("carried")

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.hot.keys).orderBy(SLICE)

    def _with_carried(
        self, rows: DataFrame, aggregates: NamedColumns, carryover: NamedColumns
    ) -> DataFrame:
        """Add the `carried` struct by evaluating `carryover` over the per-slice `aggregates` of each hot key."""
        summaries = (
            self.rows.where(self.hot.is_hot)
            .groupBy(*self.group)
            .agg(*_alias_columns(aggregates))
        )
        return rows.join(
            summaries.select(
                *self.group, F.struct(*_alias_columns(carryover)).alias("carried")
            ),
            self.group,
            "left",
        )


def _alias_columns(columns: NamedColumns) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def quantile_boundaries(rows: DataFrame, column: str, num_buckets: int) -> list[float]:
    """Return ascending boundaries that split a numeric column into about `num_buckets` equal-frequency buckets."""
    if num_buckets < 2:
        return []
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    return sorted(
        set(
            rows.approxQuantile(
                column, probabilities, relativeError=_BOUNDARY_TOLERANCE / num_buckets
            )
        )
    )


def with_range_number(
    rows: DataFrame, column: str, splits: Sequence[float], output_col: str
) -> DataFrame:
    """Bucketize a non-null column at `splits` and add the zero-based bucket index as `output_col`."""
    if not splits:
        return rows.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=column, outputCol=output_col
    )
    return bucketizer.transform(rows).withColumn(
        output_col, null_to_zero(F.col(output_col).cast("int"))
    )


def slice_by_value(
    rows: DataFrame, keys: Sequence[str], order_col: str = "seq"
) -> SlicedFrame:
    """Slice each hot key at its own quantiles of a numeric column that is unique within a key.

    The input is scanned more than once, so materialize or cache it first if it is expensive to compute.
    """
    splits_by_digest = dict(
        sorted(_sample_hot_key_boundaries(rows, keys, order_col).items())
    )
    if not splits_by_digest:
        return SlicedFrame(
            rows.withColumn(SLICE, F.lit(0)), HotKeys(list(keys), {}), [order_col]
        )

    # Encode each row's hot-key rank and split rank as one number, so that all slices form consecutive ranges.
    all_splits = sorted(
        {split for splits in splits_by_digest.values() for split in splits}
    )
    stride = len(all_splits) + 1
    starts = []
    spans = {}
    for rank, (digest, splits) in enumerate(splits_by_digest.items(), 1):
        spans[digest] = range(len(starts) + 1, len(starts) + len(splits) + 2)
        starts += [
            rank * stride,
            *(rank * stride + bisect_right(all_splits, split) for split in splits),
        ]
    hot_keys = HotKeys(list(keys), spans)
    ranked_df = with_range_number(
        rows.withColumn("_place", _digest(keys)),
        "_place",
        list(splits_by_digest),
        "_key_rank",
    )
    ranked_df = with_range_number(ranked_df, order_col, all_splits, "_cut_rank")
    encoded_df = ranked_df.withColumn(
        "_place", F.col("_key_rank").cast("long") * stride + F.col("_cut_rank")
    )
    sliced_df = with_range_number(encoded_df, "_place", starts, SLICE).drop(
        "_place", "_key_rank", "_cut_rank"
    )
    return SlicedFrame(
        sliced_df.withColumn(SLICE, F.when(hot_keys.is_hot, F.col(SLICE)).otherwise(0)),
        hot_keys,
        [order_col],
    )


def _sample_hot_key_boundaries(
    rows: DataFrame, keys: Sequence[str], order_col: str, row_count: int | None = None
) -> dict[int, list[float]]:
    """Estimate hot keys and their slice boundaries from one bounded sample, as Spark's range partitioning does.

    The row count is estimated from the size in bytes. An exact count runs only if the sample is too small.
    """
    num_slices = _target_slice_count(rows)
    target_size = num_slices * _PROBES_PER_SLICE
    expected_rows = (
        estimated_bytes(rows) // _ESTIMATED_ROW_BYTES
        if row_count is None
        else row_count
    )
    fraction = target_size / max(expected_rows, target_size)
    with cached(
        rows.sample(fraction, seed=0).select(
            _digest(keys), F.col(order_col).cast("double").alias("at")
        )
    ) as sample_df:
        sample_size = sample_df.count()
        if (
            fraction < 1
            and row_count is None
            and sample_size < num_slices * _FEWEST_PROBES_PER_SLICE
        ):
            return _sample_hot_key_boundaries(rows, keys, order_col, rows.count())
        samples_per_slice = min(sample_size, target_size) // num_slices + 1
        by_key = sample_df.sample(
            target_size / max(sample_size, target_size), seed=1
        ).groupBy("digest")
        splits = F.filter(
            F.sort_array(F.collect_list("at")),
            lambda _, i: (i > 0) & (i % samples_per_slice == 0),
        )
        return dict(
            by_key.agg(F.array_distinct(splits).alias("cuts"))
            .where("size(cuts) > 0")
            .collect()
        )


def slice_by_sorting(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> SlicedFrame:
    """Slice hot keys by range partitioning on columns of any type. Rows that tie on all of them share a slice."""
    hot_keys = HotKeys.measure(rows, keys)
    unsliced_df = rows.where(~hot_keys.is_hot).withColumn(SLICE, F.lit(0))
    if not hot_keys.spans:
        return SlicedFrame(unsliced_df, hot_keys, list(order_cols))
    sliced_df = _ranges_as_slices(
        rows.where(hot_keys.is_hot).repartitionByRange(
            hot_keys.slices, *keys, *order_cols
        )
    )
    bounds = sliced_df.groupBy(_digest(keys)).agg(F.min(SLICE), F.max(SLICE)).collect()
    spans = {digest: range(first, last + 1) for digest, first, last in bounds}
    return SlicedFrame(
        unsliced_df.unionByName(sliced_df), HotKeys(list(keys), spans), list(order_cols)
    )


def slice_globally(rows: DataFrame, order_cols: Sequence[str]) -> SlicedFrame:
    """Slice a table as if all its rows had one key, for global ranks and running totals."""
    global_key = HotKeys(
        [], {0: range(1, get_shuffle_partitions(rows.sparkSession) + 1)}
    )
    return SlicedFrame(
        _ranges_as_slices(rows.repartitionByRange(*order_cols)),
        global_key,
        list(order_cols),
    )


def _ranges_as_slices(partitioned_df: DataFrame) -> DataFrame:
    """Number slices by partition ID and materialize, since Spark resamples range boundaries on every evaluation."""
    return materialize(partitioned_df.withColumn(SLICE, F.spark_partition_id() + 1))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join on `keys`, distributing the rows of hot keys across tasks by a hash of the `salt` columns.

    Salting is skipped if `lookup_df` is small enough to broadcast, since no shuffle is needed.
    If `rows` is expensive to compute twice, pass a cheaper table with the same keys as `keyed_like`.
    """
    if fits_broadcast(lookup_df):
        return rows.join(lookup_df, list(keys), how)
    return HotKeys.measure(
        rows if keyed_like is None else keyed_like, keys
    ).salted_join(rows, lookup_df, salt, how)
