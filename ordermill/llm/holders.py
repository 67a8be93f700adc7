"""Looks up per-seed aggregates for each document, such as the earliest document that contains the seed.

Each edit in a cluster of near duplicates splits the seeds of all its members, so the number of seed
occurrences grows quadratically with cluster size, up to one per word. Occurrences are therefore never
exploded into rows. Instead, similar documents are grouped into a block, which sends each distinct seed
to a shard once and receives one result for it.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.blocks import words_per_task
from ordermill.llm.key_tables import KeySpace, ValueLookup, decode_keyed_columns
from ordermill.llm.parcels import MESSAGE_SCHEMA, pack_runs, unpack_each
from ordermill.llm.storage import store
from ordermill.llm.words import lengths_to_offsets

Columns = Sequence[np.ndarray]

INT64_MAX = np.iinfo(np.int64).max
# Clusters are hash-partitioned into blocks, so one block may be several times the average size.
_BLOCKS_PER_SHARD = 3


class SeedQuery(NamedTuple):
    """A per-seed aggregation.

    `facts_of` extracts a block's seeds and value columns, `combine` aggregates the values by seed,
    and `answer` computes the final result from the aggregates.
    """

    facts_of: Callable[[pa.RecordBatch], Columns]
    combine: Callable[[np.ndarray, Columns], np.ndarray]
    answer: Callable[[np.ndarray], np.ndarray]


class SeedBlocks(NamedTuple):
    """Documents with their `seed` array and assigned `block`, plus the key space that shards the seeds."""

    rows: DataFrame
    space: KeySpace

    @classmethod
    def of(cls, seeds: DataFrame) -> "SeedBlocks":
        """Assigns blocks by clustering documents on their minimum seed, splitting only clusters larger than a block."""
        shard_size = words_per_task(seeds.sparkSession)
        block_size = shard_size / _BLOCKS_PER_SHARD
        clustered_df = seeds.withColumn("family", F.array_min("seed"))
        cluster_sizes = store(
            clustered_df.groupBy("family").agg(F.sum(F.size("seed")).alias("places"))
        )
        num_occurrences = cluster_sizes.agg(F.sum("places")).first()[0] or 1
        # Safe to broadcast: there are fewer oversized clusters than blocks.
        oversized_df = cluster_sizes.select(
            "family", F.ceil(F.col("places") / block_size).alias("parts")
        ).where("parts > 1")
        block_id = F.pmod(
            F.xxhash64("family", F.pmod(F.xxhash64("row"), "parts")),
            math.ceil(num_occurrences / block_size),
        )
        rows = clustered_df.join(F.broadcast(oversized_df), "family", "left").select(
            *seeds.columns, block_id.alias("block")
        )
        return cls(
            rows, KeySpace.of(math.ceil(num_occurrences / shard_size), shard_size)
        )

    def ask(
        self,
        query: SeedQuery,
        finalize: Callable[[pa.RecordBatch, ValueLookup], pa.RecordBatch],
        schema: pa.Schema,
    ) -> DataFrame:
        """Runs `query`, then applies `finalize` to each block with a lookup from its extracted seeds to their results."""
        key_space = self.space

        def build_requests(block: pa.Table) -> pa.Table:
            seeds, *values = query.facts_of(pa.concat_batches(block.to_batches()))
            keys, codes = np.unique(key_space.fold(seeds), return_inverse=True)
            return pa.table(
                key_space.address(
                    block["block"][0].as_py(), keys, *query.combine(codes, values)
                )
            )

        def aggregate_shard(messages: pa.Table) -> pa.Table:
            decoded = decode_keyed_columns(messages)
            keys, *values = np.concatenate(decoded, axis=1)
            codes = np.unique(keys, return_inverse=True)[1]
            results = query.answer(query.combine(codes, values))[:, codes]
            responses = pack_runs(
                lengths_to_offsets(np.array([columns.shape[1] for columns in decoded])),
                *results
            )
            return pa.table(
                [messages["shard"], messages["block"], responses], schema=MESSAGE_SCHEMA
            )

        def apply_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
            def lookup_results(seeds: np.ndarray) -> np.ndarray:
                return results[
                    :, np.unique(key_space.fold(seeds), return_inverse=True)[1]
                ]

            results = np.concatenate(
                list(unpack_each(responses.sort_by("shard"))), axis=1
            )
            return pa.table(
                finalize(pa.concat_batches(block.to_batches()), lookup_results)
            )

        blocks = self.rows.groupBy("block")
        requests = blocks.applyInArrow(
            build_requests, from_arrow_schema(MESSAGE_SCHEMA)
        )
        responses = requests.groupBy("shard").applyInArrow(
            aggregate_shard, from_arrow_schema(MESSAGE_SCHEMA)
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            apply_responses, from_arrow_schema(schema)
        )


def least_of_each(codes: np.ndarray, columns: Columns) -> np.ndarray:
    """Returns each column's minimum per group, where `codes` holds zero-based group IDs."""
    minima = np.full((len(columns), codes.max() + 1), INT64_MAX)
    for column_minima, column in zip(minima, columns, strict=True):
        np.minimum.at(column_minima, codes, column.astype(np.int64, copy=False))
    return minima


def least_in_order(codes: np.ndarray, columns: Columns) -> np.ndarray:
    """Returns the lexicographically smallest entry per group, where `codes` holds zero-based group IDs."""
    minima, indices = [], np.arange(len(codes))
    for column in columns:
        minima.append(least_of_each(codes, [column[indices]])[0])
        is_min = column[indices] == minima[-1][codes]
        codes, indices = codes[is_min], indices[is_min]
    return np.stack(minima)
