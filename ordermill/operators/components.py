"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by the edges in its partition. A node that
appears in several partitions links their local roots, and those links form the next, smaller graph.
Edges are partitioned by the endpoint with the lower random rank, so even a long chain shrinks by a
constant factor per iteration, and the number of iterations is logarithmic in its length.
"""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.skew import salted_join
from ordermill.sources.scratch import materialize

_BATCHES_PER_MERGE = 200

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, single_task_threshold: int = 0) -> DataFrame:
    """Return each `node` with its `component` ID, given edges between integer nodes `a` and `b`.

    Once at most `single_task_threshold` edges remain, one task finishes the graph. Adaptive query execution
    has a similar effect, but only if partition coalescing is enabled in the session.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        fits_one_task = (
            single_task_threshold > 0 and edges.count() <= single_task_threshold
        )
        merged = materialize(_merge_within_tasks(edges, len(mappings), fits_one_task))
        mappings.append(merged.select("node", "component"))
        edges = merged.select(
            F.col("component").alias("a"), F.explode("other_roots").alias("b")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = salted_join(
            mapping, final_labels, ["component"], salt=["node"], how="left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _merge_within_tasks(edges: DataFrame, seed: int, fits_one_task: bool) -> DataFrame:
    edges = edges.repartition(1) if fits_one_task else edges.distinct()
    ranked = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    if not fits_one_task:
        # Co-locating edges is only an optimization, so Spark may split a high-degree node's skewed partition.
        ranked = ranked.withColumn("meeting_point", F.least("rank_a", "rank_b")).hint(
            "rebalance", "meeting_point"
        )
    roots = (
        ranked.mapInArrow(_local_roots, "node long, rank long, root long")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_set(F.struct("rank", "root")))["root"].alias("roots")
        )
    )
    other_roots = F.slice("roots", 2, F.size("roots"))
    return roots.select(
        "node", F.col("roots")[0].alias("component"), other_roots.alias("other_roots")
    )


def _local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its local component, one bounded chunk of edges at a time."""
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])[first_indices]
        rank_order = np.argsort(ranks)
        left, right = np.argsort(rank_order)[node_indices].reshape(2, -1)
        roots = rank_order[_min_component_labels(len(nodes), left, right)]
        yield pa.record_batch(
            {"node": nodes[rank_order], "rank": ranks[roots], "root": nodes[roots]}
        )


def _min_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    parent = np.arange(num_nodes)
    while (parent[left] != parent[right]).any():
        endpoint_roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent
