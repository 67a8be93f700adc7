"""Exact support counts for frequent item pairs and itemsets, for baskets of any size.

The input has one row per `basket` and integer `item`. Typical baskets are small enough to enumerate
their pairs directly. Bulk buyers' baskets are not, so two other techniques handle them:

- Each item carries a membership bitmask of the largest baskets, so a pair's support in those comes
  from a bitwise AND. Since minimum support is at least two, a pair is still found after each item is
  removed from the largest basket containing it. A single huge basket thus generates no pairs.
- The remaining items of large baskets are hashed into blocks. Each pair of blocks goes to one task
  across all baskets, which counts the item pairs locally and emits only the frequent ones.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.nulls import null_to_zero, present
from ordermill.operators.skew import salted_join
from ordermill.session import get_shuffle_partitions
from ordermill.sources.scratch import materialize

LARGE_BASKET = 32

_MAX_BITMASK_BASKETS = 62
_PAIRS_PER_TASK = 1_000_000
_CELLS_PER_TASK = 4
_MAX_TASKS_PER_PARTITION = 32


def frequent_pairs(
    items: DataFrame, min_support: int, large_basket: int = LARGE_BASKET
) -> DataFrame:
    """Return pairs `item_a` < `item_b` found in at least `min_support` baskets, with the count in `baskets`."""
    if min_support < 2:
        raise ValueError("min_baskets must be at least 2")
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    large_basket_sizes = materialize(basket_sizes.where(F.col("size") > large_basket))
    counts = (
        _count_small_basket_pairs(items)
        if large_basket_sizes.isEmpty()
        else _count_with_large_baskets(items, large_basket_sizes, min_support)
    )
    return counts.where(F.col("baskets") >= min_support)


def frequent_sets(
    items: DataFrame, min_support: int, large_basket: int = LARGE_BASKET
) -> DataFrame:
    """Return sorted sets of two or more `items` found in at least `min_support` baskets, with the count in `baskets`.

    Itemsets grow one item at a time, and only by an item that forms a frequent pair with their last
    one. This is most efficient when item IDs are assigned in ascending order of frequency.
    """
    pairs = materialize(frequent_pairs(items, min_support, large_basket))
    itemsets_by_level = [
        pairs.select(F.array("item_a", "item_b").alias("items"), "baskets")
    ]
    occurrences = None
    while not (
        extensions := materialize(_candidate_extensions(itemsets_by_level[-1], pairs))
    ).isEmpty():
        if occurrences is None:
            prefixes = extensions.select(
                F.slice("items", 1, 1).alias("items"), F.col("items")[1].alias("item")
            )
            singletons = items.select("basket", F.array("item").alias("items"))
            occurrences = _extend_occurrences(singletons, prefixes.distinct(), items)
        occurrences = _extend_occurrences(occurrences, extensions, items)
        counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
        itemsets_by_level.append(
            materialize(counts.where(F.col("baskets") >= min_support))
        )
    return reduce(DataFrame.union, itemsets_by_level)


def _count_small_basket_pairs(items: DataFrame) -> DataFrame:
    """Count item pairs in baskets that are known to be small."""
    return (
        items.groupBy("basket")
        .agg(F.collect_list("item").alias("items"))
        .select(F.explode("items").alias("item_a"), "items")
        .select("item_a", F.explode("items").alias("item_b"))
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )


def _count_with_large_baskets(
    items: DataFrame, large_basket_sizes: DataFrame, min_support: int
) -> DataFrame:
    """Count all candidate pairs. Each pair of blocks is counted by a single task."""
    encoded_items = _encode_largest_baskets(items, large_basket_sizes)
    large_basket_items = encoded_items.where("is_large")
    num_tasks = _estimate_task_count(large_basket_items)
    num_blocks = math.ceil(math.sqrt(num_tasks * _CELLS_PER_TASK))

    def hash_to_block(item_col: str) -> Column:
        return F.pmod(F.xxhash64(F.col(item_col)["id"]), F.lit(num_blocks))

    grouped_by_block = large_basket_items.groupBy(
        "basket", "is_giant", hash_to_block("item").alias("row")
    )
    row_blocks = materialize(
        grouped_by_block.agg(F.collect_list("item").alias("firsts"))
    )
    column_blocks = row_blocks.select(
        "basket", F.col("row").alias("column"), F.col("firsts").alias("seconds")
    )
    weight = F.when(F.col("is_giant"), 0).otherwise(1).alias("weight")
    block_pairs = salted_join(
        row_blocks, column_blocks, ["basket"], salt=["row"]
    ).select("row", "column", "firsts", "seconds", weight)
    small_basket_pairs = _count_small_basket_pairs(
        encoded_items.where(~F.col("is_large"))
    ).select(
        hash_to_block("item_a"),
        hash_to_block("item_b"),
        F.array("item_a"),
        F.array("item_b"),
        "baskets",
    )

    a, b = F.col("a"), F.col("b")
    bitmask_support = F.bit_count(a["giants"].bitwiseAND(b["giants"]))
    return (
        block_pairs.union(small_basket_pairs)
        .repartition(num_tasks, "row", "column")
        .withColumn("a", F.explode("firsts"))
        .withColumn("b", F.explode("seconds"))
        .where(
            (a["id"] < b["id"])
            & ((F.col("weight") > 0) | (bitmask_support >= min_support))
        )
        .groupBy("row", "column", a["id"].alias("item_a"), b["id"].alias("item_b"))
        .agg((F.sum("weight") + F.max(bitmask_support)).alias("baskets"))
        .drop("row", "column")
    )


def _encode_largest_baskets(
    items: DataFrame, large_basket_sizes: DataFrame
) -> DataFrame:
    """Encode each item as its `id` and a basket bitmask (`giants`), and drop it from the largest basket in its mask."""
    largest_baskets = [
        row.basket
        for row in large_basket_sizes.orderBy(F.desc("size"), "basket").take(
            _MAX_BITMASK_BASKETS
        )
    ]
    bit_by_basket = F.map_from_arrays(
        F.lit(largest_baskets),
        F.lit([1 << rank for rank in range(len(largest_baskets))]),
    )
    baskets = large_basket_sizes.withColumn(
        "bit", F.try_element_at(bit_by_basket, "basket").cast("long")
    )
    enriched_items = materialize(
        salted_join(items, baskets, ["basket"], salt=["item"], how="left")
    )

    item_bitmasks = (
        enriched_items.where(present("bit"))
        .groupBy("item")
        .agg(F.bit_or("bit").alias("giants"))
    )
    is_in_larger_basket = F.col("giants").bitwiseAND(F.col("bit") - 1) != 0
    item = F.struct(F.col("item").alias("id"), null_to_zero("giants").alias("giants"))
    return (
        salted_join(
            enriched_items, item_bitmasks, ["item"], salt=["basket"], how="left"
        )
        .where(~present("bit") | is_in_larger_basket)
        .select(
            "basket",
            item.alias("item"),
            present("size").alias("is_large"),
            present("bit").alias("is_giant"),
        )
    )


def _estimate_task_count(items: DataFrame) -> int:
    """Estimate the task count from the number of pairs, since Spark would use the blocks' much smaller byte size."""
    num_pairs = (
        items.groupBy("basket")
        .count()
        .agg(null_to_zero(F.sum(F.pow("count", 2) / 2)))
        .first()[0]
    )
    num_partitions = get_shuffle_partitions(items.sparkSession)
    return min(
        max(num_partitions, math.ceil(num_pairs / _PAIRS_PER_TASK)),
        num_partitions * _MAX_TASKS_PER_PARTITION,
    )


def _candidate_extensions(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair each frequent itemset with every candidate next `item`, pruned by checking two of the subsets."""
    split_itemsets = itemsets.select(
        "items",
        F.slice("items", 1, F.size("items") - 1).alias("stem"),
        F.element_at("items", -1).alias("item_a"),
    )
    siblings = split_itemsets.select("stem", F.col("item_a").alias("item_b"))
    candidates = salted_join(split_itemsets, pairs, ["item_a"], salt=["items"]).join(
        siblings, ["stem", "item_b"], "left_semi"
    )
    return candidates.select("items", F.col("item_b").alias("item"))


def _extend_occurrences(
    occurrences: DataFrame, extensions: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the itemset occurrences whose basket also contains an extension item, with that item appended."""
    matched = salted_join(occurrences, extensions, ["items"], salt=["basket"]).join(
        items, ["basket", "item"]
    )
    return materialize(
        matched.select("basket", F.array_append("items", F.col("item")).alias("items"))
    )
