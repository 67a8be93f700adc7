import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.operators.ranking import with_global_row_number
from ordermill.operators.skew import (
    HotKeys,
    salted_join,
    slice_by_sorting,
    slice_by_value,
)
from tests.comparison import assert_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where key 0 has half the rows and `seq` is very unevenly spaced."""
    row_id = F.col("id")
    return spark.range(NUM_ROWS).select(
        F.when(row_id % 2 == 0, 0).otherwise(row_id % 401).alias("key"),
        (row_id * row_id * row_id * row_id - 10**9).alias("seq"),
        F.when(row_id % 7 > 0, row_id % 11 - 3).alias("value"),
    )


def _max_partition_fraction(df) -> float:
    return (
        max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())
        / NUM_ROWS
    )


@pytest.fixture(params=["by value", "by sorting"])
def sliced(request, rows):
    return (
        slice_by_value(rows, ["key"])
        if request.param == "by value"
        else slice_by_sorting(rows, ["key"], ["seq"])
    )


def test_running_aggregates_match_unsliced_window(rows, sliced):
    window = Window.partitionBy("key").orderBy("seq")
    value = F.col("value")
    running_sum, running_min, running_max = (
        agg_func(value).over(window) for agg_func in (F.sum, F.min, F.max)
    )
    expected_df = rows.select(
        "seq", F.coalesce(running_sum, F.lit(0)), running_min, running_max
    )
    actual_df = sliced.with_running(
        {"total": value}, minima={"lowest": value}, maxima={"highest": value}
    )
    assert_rows(
        actual_df.select("seq", "total", "lowest", "highest"),
        collect_sorted_rows(expected_df),
    )


def test_with_previous_matches_lag_over_unsliced_window(rows, sliced):
    window = Window.partitionBy("key").orderBy("seq")
    expected_df = rows.select(
        "seq", F.lag("seq").over(window), F.lag("value").over(window)
    )
    actual_df = sliced.with_previous("seq", "value").select(
        "seq", F.col("previous.seq").alias("at"), "previous.value"
    )
    assert_rows(actual_df, collect_sorted_rows(expected_df))


def test_only_skewed_key_is_flagged_as_hot(rows):
    assert_rows(
        rows.where(HotKeys.measure(rows, ["key"]).is_hot).select("key").distinct(),
        [(0,)],
    )


def test_preaggregated_counts_produce_same_slices(rows):
    assert HotKeys.measure(
        rows.groupBy("key").count(), ["key"], weight="count"
    ) == HotKeys.measure(rows, ["key"])


def test_small_table_uses_same_slice_count_as_large_table(rows, configure):
    configure("spark.sql.files.openCostInBytes", "4m")
    assert HotKeys.measure(rows, ["key"]).slices == 17


@pytest.mark.parametrize("partitions", [40, 4000])
def test_replicated_rows_scale_linearly_with_partition_count(
    spark, configure, partitions
):
    """Key frequency follows an inverse-square distribution, so more partitions yield more hot keys."""
    skewed_df = spark.range(1, 50_000, numPartitions=1).select(
        F.col("id").alias("seq"), F.expr("50000 div id").alias("key")
    )
    keys_df = spark.range(50_001, numPartitions=1).toDF("key")
    configure("spark.sql.shuffle.partitions", str(partitions))
    for hot_keys in (
        HotKeys.measure(skewed_df, ["key"]),
        slice_by_value(skewed_df, ["key"]).hot,
    ):
        assert (
            3 * partitions
            < hot_keys.copies(keys_df).where("slice > 0").count()
            <= 8 * partitions
        )


def test_hot_keys_with_disjoint_seq_ranges_are_sliced_evenly(spark):
    df = spark.range(NUM_ROWS).select(
        F.col("id").alias("seq"), F.expr("id div 1500").alias("key")
    )
    assert (
        slice_by_value(df, ["key"])
        .rows.groupBy("key", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < NUM_ROWS / 25
    )


def test_sliced_join_matches_plain_join(spark, rows, sliced):
    lookup_df = spark.range(300).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("name")
    )
    assert_rows(
        sliced.join(lookup_df).rows.select("seq", "name"),
        collect_sorted_rows(rows.join(lookup_df, "key").select("seq", "name")),
    )


def test_hot_key_slice_size_is_bounded(sliced):
    assert (
        sliced.rows.groupBy(*sliced.group).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 10
    )


def test_hot_key_is_redistributed_when_input_is_partitioned_by_key(rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        _max_partition_fraction(
            slice_by_value(rows.repartition("key"), ["key"]).partitioned()
        )
        < 0.3
    )


def test_salted_join_matches_plain_join_and_reduces_skew(spark, rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(300).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("name")
    )
    joined_df = salted_join(rows, lookup_df, ["key"], salt=["seq"], how="left")
    assert_rows(joined_df, collect_sorted_rows(rows.join(lookup_df, "key", "left")))
    assert _max_partition_fraction(joined_df) < 0.3


def test_global_row_number_breaks_ties_by_secondary_sort_key(rows):
    ranked_df = with_global_row_number(rows, ["key", "seq"]).select(
        "position", "key", "seq"
    )
    assert_rows(
        ranked_df,
        [
            (position, *row)
            for position, row in enumerate(
                sorted(collect_sorted_rows(rows.drop("value"))), 1
            )
        ],
    )
