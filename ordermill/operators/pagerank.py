"""Weighted PageRank implemented with joins and aggregations.

Dangling nodes (those without outgoing links) distribute their score across all nodes, which would
normally require a global sum in every iteration. Instead, a virtual teleport node tracks their combined
score: it receives a copy of their incoming contributions and links uniformly to all nodes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.operators.sizes import fits_broadcast
from ordermill.operators.skew import HotKeys, salted_join
from ordermill.sources.scratch import materialize

DAMPING = 0.85
ITERATIONS = 20

_TELEPORT_NODE_ID = -1
_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return each `node` with its `in_weight` and `score`, given distinct links (`source`, `target`, `weight`)."""
    links = materialize(links)
    indexed_nodes = materialize(_index_nodes(nodes, links))
    transitions = materialize(_build_transitions(indexed_nodes, links))
    join_scores = _make_score_join(transitions, indexed_nodes)
    is_teleport = F.col("id") == _TELEPORT_NODE_ID
    contribution = F.col("share") * (
        damping * F.col("score") + F.when(is_teleport, 1 - damping).otherwise(0.0)
    )

    scores = transitions.where(is_teleport).select(
        F.col("target_id").alias("id"), F.col("share").alias("score")
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
        scored_transitions = join_scores(scores)
        scores = (
            scored_transitions.groupBy("target_id")
            .agg(F.sum(contribution).alias("score"))
            .withColumnRenamed("target_id", "id")
        )
    return indexed_nodes.join(scores, "id").select("node", "in_weight", "score")


def _make_score_join(
    transitions: DataFrame, indexed_nodes: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Choose the strategy for joining transitions to scores, which have one row per row of `indexed_nodes`."""
    if fits_broadcast(indexed_nodes):
        return lambda scores: transitions.join(F.broadcast(scores), "id")
    hot_keys = HotKeys.measure(transitions, ["id"])
    # A shuffle hash join built on the scores avoids sorting the much larger transitions table.
    return lambda scores: hot_keys.salted_join(
        transitions, scores.hint("shuffle_hash"), salt=["target_id"]
    )


def _index_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    outgoing = links.select(
        F.col("source").alias("node"), F.col("weight").alias("out_weight")
    )
    incoming = links.select(
        F.col("target").alias("node"), F.col("weight").alias("in_weight")
    )
    return (
        nodes.unionByName(outgoing, allowMissingColumns=True)
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            total("in_weight").alias("in_weight"),
            total("out_weight").alias("out_weight"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_transitions(indexed_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the `share` of its score that each `id` passes to each `target_id`, including the teleport node."""
    sources = indexed_nodes.select(F.col("node").alias("source"), "id", "out_weight")
    targets = indexed_nodes.select(
        F.col("node").alias("target"),
        F.col("id").alias("target_id"),
        (F.col("out_weight") == 0).alias("is_dead_end"),
    )
    links_with_source = salted_join(links, sources, ["source"], salt=["target"])
    link_transitions = salted_join(
        links_with_source, targets, ["target"], salt=["id"], keyed_like=links
    ).select(
        "id",
        "target_id",
        "is_dead_end",
        (F.col("weight") / F.col("out_weight")).alias("share"),
    )
    uniform_share = F.try_divide(
        F.lit(1.0), indexed_nodes.select(F.count("*")).scalar()
    )
    transitions = link_transitions.union(
        targets.select(
            F.lit(_TELEPORT_NODE_ID), "target_id", "is_dead_end", uniform_share
        )
    )
    # The teleport node also distributes the (1 - damping) term, so it needs a score even without dangling nodes.
    transitions = transitions.union(
        links.sparkSession.range(1).select(
            F.lit(_TELEPORT_NODE_ID), F.lit(_TELEPORT_NODE_ID), F.lit(False), F.lit(0.0)
        )
    )

    target_ids = F.when(
        F.col("is_dead_end"), F.array("target_id", F.lit(_TELEPORT_NODE_ID))
    ).otherwise(F.array("target_id"))
    exploded = transitions.withColumn("target_id", F.explode(target_ids))
    return exploded.groupBy("id", "target_id").agg(F.sum("share").alias("share"))
