"""Mixes sources to target weights by systematic sampling.

Each document has an expected copy count of `target / source_size`. A running sum of these counts is
computed per source and shifted by one random offset, and a document is sampled once for each integer
that its interval of the sum crosses. Documents are sorted by size, so the sampled word count of a
source differs from its target by less than the size of its longest document.

Only built-in Spark functions are used. Only sizes are shuffled, and the running sum of a
large source is computed in slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.expressions import WORD, null_to_empty
from ordermill.llm.rows import row_hash, select_rows_by_decisions
from ordermill.llm.storage import store
from ordermill.operators.skew import slice_by_sorting, slice_globally

Weights = Mapping[str | None, float] | Sequence[float]

# Decimal sums don't depend on summation order, so results are reproducible regardless of partitioning.
_DECIMAL_SCALE = 12
_DECIMAL_TYPE = f"decimal(16,{_DECIMAL_SCALE})"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weights` is either a mapping keyed by `source`, where missing sources get weight 0, or a list that is
    cycled over the sources in code point order, nulls last. The mix has `budget` times the total word count
    of `docs`. Each source is capped at `max_epochs` times its word count, and any shortfall is
    redistributed among the other sources by weight.

    Returns, for each input row, `doc_id`, `row_hash`, `source`, its `size` in words, its source's `source_size`
    and `target`, `copies`, and `taken` (the sampled word count). A null text has size 0. A null source is treated
    as a separate source, and a source with no words has a target of 0 and no copies. Duplicate rows are sampled
    separately, and ties in size are broken by a seeded hash.
    """
    if not 0 < max_epochs < 10_000 or budget < 0:
        raise ValueError(
            "max_epochs must lie between 1 and 9,999, and the budget can't be negative"
        )
    size = F.regexp_count(null_to_empty("text"), F.lit(WORD)).cast("long").alias("size")
    sizes_df = docs.select(
        "doc_id", row_hash(docs), F.struct("source").alias("origin"), size
    )
    # The row ID only breaks ties between exact duplicates, so that a slice boundary can fall between them.
    tie_breakers = {
        "lot": F.xxhash64(F.lit(seed), "row_hash"),
        "row": F.monotonically_increasing_id(),
    }
    sizes_df = store(sizes_df.withColumns(tie_breakers))
    sources_df = store(
        sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    targets_df = _with_targets(
        store(_with_weights(sources_df, weights)), budget, max_epochs
    )

    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(10**_DECIMAL_SCALE))
        / 10**_DECIMAL_SCALE
    )
    rates_df = targets_df.withColumns(
        {
            "expected": expected_copies.cast(_DECIMAL_TYPE),
            "offset": offset.cast(_DECIMAL_TYPE),
        }
    )
    sorted_slices = slice_by_sorting(
        sizes_df, ["origin"], ["size", *tie_breakers]
    ).join(rates_df)
    interval_end = F.col("expected_so_far") + F.col("offset")
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("expected"))).cast(
        "long"
    )
    return sorted_slices.with_running(
        sums={"expected_so_far": F.col("expected")}
    ).select(
        "doc_id",
        "row_hash",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated as many times as `plan_mix` specifies."""
    return select_rows_by_decisions(
        docs, plan_mix(docs, weights, budget, max_epochs, seed), F.sum("copies")
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below zero")
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(item)
            for pair in zip(weights, values, strict=True)
            if pair[0] is not None
            for item in pair
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string,double>"), source
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.coalesce(mapped_weight, F.lit(0.0))
        )
    else:
        sorted_slices = slice_globally(
            sources_df.withColumn("unnamed", source.isNull()), ["unnamed", "origin"]
        )
        sources_df = sorted_slices.with_running(sums={"rank": F.lit(1)})
        weight = F.lit(values)[((F.col("rank") - 1) % len(values)).cast("int")]
    return sources_df.select("origin", "source_size", weight.alias("weight"))


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Assign targets by water-filling: find the words per unit weight at which the capped targets sum to the budget.

    Sources reach their caps in order of cap / weight. For each source, assuming that all earlier ones
    are capped gives a level that is either too low or exact, so the maximum is the true level.
    """
    cap = (F.col("source_size") * max_epochs).cast("double")
    weight = F.col("weight")
    total_words, total_weight = sources_df.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    sorted_slices = slice_globally(
        sources_df.where(weight > 0).withColumn("runs_out", cap / weight),
        ["runs_out", "origin"],
    )
    running_sums_df = sorted_slices.with_running(sums={"caps": cap, "weights": weight})
    remaining_words = budget * (total_words or 0) - (F.col("caps") - cap)
    remaining_weight = F.greatest(
        (total_weight or 0) - (F.col("weights") - weight), weight
    )
    (level,) = running_sums_df.agg(F.max(remaining_words / remaining_weight)).first()
    return sources_df.select(
        "origin", "source_size", F.least(cap, weight * (level or 0.0)).alias("target")
    )
