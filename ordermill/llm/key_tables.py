"""Counts hashed keys, such as words or shingles, across a corpus and joins the counts back to the documents.

Each block emits each distinct key once, so even a hot key that makes up a third of the corpus adds
only one entry per block to its shard. As the corpus grows, the shard count increases, not the shard size.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.blocks import Block, Corpus, words_per_task
from ordermill.llm.parcels import (
    MESSAGE_SCHEMA,
    address,
    query_shards,
    pack,
    unpack_each,
)
from ordermill.llm.storage import PACKED_WRITE_OPTIONS, store_briefly

KeyExtractor = Callable[[Block], np.ndarray]
ValueLookup = Callable[[np.ndarray], np.ndarray]

# The `parcel` column holds a shard's sorted, delta-encoded keys and their values.
SHARD_SCHEMA = "shard long, parcel binary"


class KeySpace(NamedTuple):
    """Maps keys into `shards` ranges of `width` keys each, sized for a corpus of `capacity` words."""

    shards: int
    width: int
    capacity: float

    @classmethod
    def of(
        cls, n_shards: int, words_per_shard: float, key_bits: int = 63
    ) -> "KeySpace":
        n_shards = max(n_shards, 1)
        return cls(
            n_shards,
            min(1 << key_bits, ((1 << 63) - 1) // n_shards),
            n_shards * words_per_shard,
        )

    def fold(self, keys: np.ndarray) -> np.ndarray:
        return keys % (self.shards * self.width)

    def address(
        self, sender: int, folded_keys: np.ndarray, *values: np.ndarray
    ) -> pa.RecordBatch:
        """Build messages from sorted keys, delta-encoding the keys within each shard."""
        shard_ids, keys = np.divmod(folded_keys, self.width)
        deltas = np.where(
            np.diff(shard_ids, prepend=-1), keys, np.diff(keys, prepend=0)
        )
        return address(sender, shard_ids, deltas, *values)


class KeyTable(NamedTuple):
    """A map from keys to positive integers, stored as `SHARD_SCHEMA` rows. Missing keys map to 0."""

    rows: DataFrame
    space: KeySpace


@contextmanager
def count_keys(
    corpus: Corpus,
    key_fn: KeyExtractor,
    keys_per_word: float = 1.0,
    key_bits: int = 63,
    min_count: int = 1,
) -> Iterator[KeyTable]:
    """Count the keys that `key_fn` extracts from all blocks, keeping those seen at least `min_count` times.

    Within a shard, keys are limited to `key_bits` bits. Fewer bits reduce the shuffle size, but
    collisions can cause overcounting (never undercounting).
    """
    words_per_shard = words_per_task(corpus.blocks.sparkSession) / keys_per_word
    key_space = KeySpace.of(
        math.ceil(corpus.size / words_per_shard), words_per_shard, key_bits
    )

    def count_block(block: Block) -> pa.RecordBatch:
        return key_space.address(
            block.first_row,
            *np.unique(key_space.fold(key_fn(block)), return_counts=True)
        )

    def merge_counts(messages: pa.Table) -> pa.Table:
        keys, counts = np.concatenate(decode_keyed_columns(messages), axis=1)
        keys, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.int64)
        is_frequent = totals >= min_count
        payload = pack(np.diff(keys[is_frequent], prepend=0), totals[is_frequent])
        return pa.table({"shard": messages["shard"][:1], "parcel": [payload]})

    with store_briefly(
        corpus.map(count_block, MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_counts, SHARD_SCHEMA),
        PACKED_WRITE_OPTIONS,
    ) as counts_df:
        yield KeyTable(counts_df, key_space)


def look_up(
    corpus: Corpus,
    table: KeyTable,
    key_fn: KeyExtractor,
    transform: Callable[[Block, ValueLookup], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `transform` to each block, passing a lookup from `key_fn(block)` to the values in `table`."""
    key_space = table.space

    def build_requests(block: Block) -> pa.RecordBatch:
        folded_keys = np.sort(key_space.fold(key_fn(block)))
        return key_space.address(
            block.first_row, folded_keys[np.diff(folded_keys, prepend=-1) > 0]
        )

    def transform_block(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        values = np.concatenate(
            [np.zeros((1, 0), np.int64), *unpack_each(replies.sort_by("shard"))], axis=1
        )[0]
        return transform(
            Block.at(blocks, 0),
            lambda keys: values[
                np.unique(key_space.fold(keys), return_inverse=True)[1]
            ],
        )

    n_replicas = F.lit(max(1, round(corpus.size / key_space.capacity)))
    requests_df = corpus.map(build_requests, MESSAGE_SCHEMA).withColumn(
        "replicas", n_replicas
    )
    replies_df = query_shards(
        table.rows.withColumn("replicas", n_replicas),
        requests_df,
        _answer_lookups,
        MESSAGE_SCHEMA,
    )
    cogrouped = corpus.blocks.groupBy("block").cogroup(replies_df.groupBy("block"))
    return cogrouped.applyInArrow(transform_block, from_arrow_schema(schema))


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.searchsorted(sorted_keys[:-1], query_keys)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def decode_keyed_columns(messages: pa.Table) -> list[np.ndarray]:
    """Unpack each message into columns, decoding the delta-encoded keys in the first column."""
    return [
        np.vstack([columns[0].cumsum(), columns[1:]])
        for columns in unpack_each(messages)
    ]


def build_shard_lookup(shard: pa.Table) -> ValueLookup:
    """Return a function that maps a shard's keys to their values. `shard` may be empty."""
    deltas, values = next(unpack_each(shard), np.zeros((2, 0), np.int64))
    keys, values = deltas.cumsum(), np.append(values, 0)
    return lambda query_keys: values[find(keys, query_keys)]


def _answer_lookups(shard: pa.Table, requests: pa.Table) -> pa.Table:
    lookup = build_shard_lookup(shard)
    replies = [pack(lookup(deltas.cumsum())) for deltas in unpack_each(requests)]
    return pa.table(
        [requests["shard"], requests["block"], replies], schema=MESSAGE_SCHEMA
    )
