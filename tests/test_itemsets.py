import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ordermill.analytics.baskets import products_bought_together
from ordermill.operators.itemsets import frequent_pairs, frequent_sets
from ordermill.schemas import INTEGER, struct_of
from ordermill.session import create_literal_df
from tests import builders
from tests.comparison import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def _generate_baskets(num_items: int, sizes: list[int]) -> list[list[int]]:
    rng = random.Random(num_items)
    return [sorted(rng.sample(range(num_items), size)) for size in sizes]


def _build_basket_items(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_literal_df(spark, rows, struct_of(basket=INTEGER, item=INTEGER))


def _count_subsets(baskets, sizes, min_baskets: int) -> dict[tuple, int]:
    counts = Counter(
        subset
        for basket in baskets
        for size in sizes
        for subset in combinations(basket, size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_frequent_pairs_match_brute_force_for_small_and_tiled_baskets(
    spark, min_baskets
):
    baskets = _generate_baskets(
        60, [1, 2, 3, 4] * 20 + [5, 6] * 40 + [9, 20, 20, 30, 45]
    )
    expected = [
        (*pair, count)
        for pair, count in _count_subsets(baskets, [2], min_baskets).items()
    ]
    assert_rows(
        frequent_pairs(
            _build_basket_items(spark, baskets), min_baskets, large_basket=4
        ),
        expected,
    )


def test_single_large_basket_does_not_cause_pair_explosion(spark):
    large_basket = spark.range(200_000).select(
        F.lit(-1).alias("basket"), F.col("id").alias("item")
    )
    items = _build_basket_items(spark, [[1, 2, 300_000], [7, 8], [7, 8]]).union(
        large_basket
    )
    assert_rows(frequent_pairs(items, 2), [(1, 2, 2), (7, 8, 3)])


def test_frequent_sets_of_all_sizes_match_brute_force(spark):
    baskets = (
        _generate_baskets(16, [1, 2, 3, 4, 5, 6] * 6 + [12]) + [[0, 3, 5, 7, 11]] * 3
    )
    expected = _count_subsets(baskets, range(2, 13), 3)
    assert_rows(
        frequent_sets(_build_basket_items(spark, baskets), 3),
        [(list(items), count) for items, count in expected.items()],
    )


def test_client_keys_do_not_collide_when_concatenated_names_match(spark):
    clients = [("a:", "b"), ("a", ":b")]
    rows = [
        {"first_name": first, "last_name": last, "product": name}
        for first, last in clients
        for name in "xxy"
    ]
    orders = builders.orders(spark, *rows, {"product": "x"})
    assert_rows(products_bought_together(orders), [("x", "y", 2, 3, 2, 1.0)])
