import random
import re
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.analytics.clients import client_identity_groups
from ordermill.analytics.products import next_purchase_rank
from ordermill.operators.components import connected_components
from ordermill.operators.pagerank import pagerank
from ordermill.queries import analyses
from ordermill.schemas import INTEGER, struct_of
from ordermill.session import create_literal_df
from tests import builders
from tests.comparison import assert_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("at_any_size")


def _find_connected_components(edges) -> list[set]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        components.append(component)
        unvisited -= component
    return components


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(5).sample(range(-(2**61), 2**61), 260)
    edges = [
        *pairwise(nodes[:150]),
        *((nodes[150], leaf) for leaf in nodes[151:258]),
        (nodes[259], nodes[259]),
    ]
    components = connected_components(
        create_literal_df(spark, edges, struct_of(a=INTEGER, b=INTEGER))
    )
    actual = collect_sorted_rows(
        components.groupBy("component").agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(members for _, members in actual) == sorted(
        map(sorted, _find_connected_components(edges))
    )


def _compute_expected_identity_groups(requests: list[dict]) -> list[tuple]:
    edges = []
    for request in requests:
        seq, email, digits = (
            request["seq"],
            request["email"] or "",
            re.sub("[^0-9]", "", request["phone_number"] or ""),
        )
        edges.append((seq, email.strip(" ").lower() if "@" in email else seq))
        edges.append((seq, digits if len(digits) >= 7 else seq))
    groups = [
        [node for node in group if isinstance(node, int)]
        for group in _find_connected_components(edges)
    ]
    return [(seq, min(group), len(group)) for group in groups for seq in group]


def test_only_valid_emails_and_phone_numbers_link_requests(spark):
    # These contact details are synthetic test data.
    contacts = [
        ("none", "n/a"),
        ("none", "123456"),
        (None, "12-34-56"),
        (" A@x.example", None),
    ]
    contacts += [
        (None, "555 0100"),
        ("a@X.example ", "(555) 01-00"),
        ("b@x.example", "5550100"),
        (None, None),
    ]
    requests = builders.requests(
        spark, *({"email": email, "phone_number": phone} for email, phone in contacts)
    )
    expected = [(seq, seq, 1) for seq in (1, 2, 3, 8)] + [
        (seq, 4, 4) for seq in (4, 5, 6, 7)
    ]
    assert_rows(client_identity_groups(requests), expected)


def test_identity_groups_match_reference_on_sample_requests(spark, data_dir):
    requests = pq.read_table(f"{data_dir}/order_requests.parquet").to_pylist()
    assert_rows(
        analyses.client_identity_groups(spark, data_dir),
        _compute_expected_identity_groups(requests),
    )


def _compute_expected_ranks(orders: list[dict]) -> list[tuple]:
    fields = ("first_name", "last_name", "order_datetime", "seq", "product")
    valid_rows = sorted(
        row
        for row in ([order[name] for name in fields] for order in orders)
        if None not in row
    )
    edge_weights = Counter(
        (a[-1], b[-1])
        for a, b in pairwise(valid_rows)
        if a[:2] == b[:2] and a[-1] != b[-1]
    )
    out_degree, in_degree = (
        Counter(endpoints) for endpoints in zip(*edge_weights.elements())
    )
    products = {row[-1] for row in valid_rows}
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        contributions = dict.fromkeys(
            products,
            sum(scores[name] for name in products - out_degree.keys()) / len(products),
        )
        for (source, target), weight in edge_weights.items():
            contributions[target] += scores[source] * weight / out_degree[source]
        scores = {
            name: 0.15 / len(products) + 0.85 * contributions[name] for name in products
        }
    return [(name, in_degree[name], scores[name]) for name in products]


def test_purchase_rank_handles_dangling_nodes_and_tied_timestamps(spark, data_dir):
    purchases = [
        ("Ada", "a"),
        ("Ada", "a"),
        ("Ada", None),
        ("Ada", "dead end"),
        ("Bo", "alone"),
        (None, "unused"),
    ]
    purchases += [("Cy", name) for name in random.Random(7).choices("abcde", k=3000)]
    edge_cases = builders.orders(
        spark,
        *({"first_name": client, "product": product} for client, product in purchases),
    )
    orders = spark.read.parquet(f"{data_dir}/order_history.parquet").union(edge_cases)
    assert_rows(
        next_purchase_rank(orders),
        _compute_expected_ranks(orders.toArrow().to_pylist()),
    )


def test_purchase_graph_uses_integer_ids_instead_of_product_names(spark):
    orders = builders.orders(spark, *({"product": name} for name in "abab"))
    with patch(
        "ordermill.analytics.products.pagerank", wraps=partial(pagerank, iterations=1)
    ) as pagerank_spy:
        assert_rows(next_purchase_rank(orders), [("a", 1, 0.5), ("b", 2, 0.5)])
    assert {dtype for df in pagerank_spy.call_args.args for _, dtype in df.dtypes} == {
        "bigint"
    }
