"""Partitions a Katz model and aggregates the contexts of very frequent words across shards.

Above the unigram level, every n-gram in a token's backoff chain has the same previous word, so that
word is the partition key. Skew is handled in two ways:

- A word too frequent for one shard is split across several by the word that follows it. Each of its
  contexts is assigned a home shard by a 63-bit hash. The home shard aggregates the sums that normalise
  the context, and stores its backoff weight for tokens whose own shard lacks the context.
- An n-gram too frequent for one shard is split further by the word before it. These hot n-grams barely
  outnumber the shards, so each is counted up front and replicated to all shards of its previous word.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm import katz_tables as tables
from ordermill.llm.blocks import hash_integers
from ordermill.llm.katz_tables import NgramLevel, Smoothing
from ordermill.llm.key_tables import SHARD_SCHEMA, KeySpace, find, decode_keyed_columns
from ordermill.llm.parcels import MESSAGE_SCHEMA, pack, pack_runs, unpack_each
from ordermill.llm.vocabulary import Ranking
from ordermill.llm.words import lengths_to_offsets


class Sharding:
    """Range-partitions the training tokens by their previous word into shards of `shard_tokens` tokens.

    `hot_grams` are the n-grams to split further, each given as its last word followed by its history.
    """

    def __init__(
        self,
        ranking: Ranking,
        shard_tokens: int,
        hot_grams: Sequence[Sequence[int]] = (),
    ):
        self.ranking = ranking
        self.shard_tokens = shard_tokens
        first_unsplit_class = 1 + (ranking.counts > shard_tokens).sum()
        self._first_whole_word = ranking.first_ids[first_unsplit_class]
        self.split_shards = -(
            -int(ranking.first_tokens[first_unsplit_class]) // shard_tokens
        )
        self.homes = KeySpace.of(self.split_shards, shard_tokens)
        ngrams_by_key = dict(
            sorted(
                (int(_hash_columns(np.array(ngram)[:, None])[0]), ngram)
                for ngram in hot_grams
            )
        )
        self._hot_keys = np.array(list(ngrams_by_key), np.int64)
        self.hot_grams = list(ngrams_by_key.values())

    def is_split(self, words: np.ndarray) -> np.ndarray:
        return (words > 0) & (words < self._first_whole_word)

    def shard_of(self, history: Sequence[np.ndarray], words: np.ndarray) -> np.ndarray:
        prev_words = history[0]
        offsets = self.ranking.tokens_before(prev_words)
        is_split = self.is_split(prev_words)
        keys = _hash_columns([words[is_split], prev_words[is_split]])
        for lagged_words in history[1:]:
            is_hot = find(self._hot_keys, keys) >= 0
            keys[is_hot] = _hash_columns([lagged_words[is_split][is_hot]], keys[is_hot])
        offsets[is_split] += keys % self.ranking.count_of(prev_words[is_split])
        return offsets // self.shard_tokens

    def shards_after(self, word: int) -> range:
        """Return the shards that hold the n-grams whose previous word is `word`."""
        (start,), (count,) = self.ranking.tokens_before(
            np.array([word])
        ), self.ranking.count_of(np.array([word]))
        return range(
            start // self.shard_tokens, (start + count - 1) // self.shard_tokens + 1
        )

    def hot_grams_in(
        self, history: Sequence[np.ndarray], words: np.ndarray
    ) -> np.ndarray:
        """Return the `hot_grams` index of each hot n-gram occurrence in the given tokens."""
        matches = [
            find(self._hot_keys, _hash_columns([words, *history[:depth]]))
            for depth in range(1, len(history))
        ]
        return np.concatenate([indices[indices >= 0] for indices in matches])

    def context_keys(self, history: Sequence[np.ndarray]) -> np.ndarray:
        """Return the home shard lookup key of each context, given its words with the most recent first."""
        return self.homes.fold(_hash_columns(history))


def _hash_columns(
    columns: Sequence[np.ndarray], seed: np.ndarray | int = 0
) -> np.ndarray:
    return reduce(lambda acc, column: hash_integers(acc + column + 1), columns, seed)


def build_hot_ngram_messages(
    counts_df: DataFrame, sharding: Sharding, order: int
) -> DataFrame:
    """Build messages that replicate each hot n-gram's `count` to all its shards. `gram` indexes `hot_grams`."""

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hot_ngram in (row for batch in batches for row in batch.to_pylist()):
            word, *history = sharding.hot_grams[hot_ngram["gram"]]
            shard_ids, padding = sharding.shards_after(history[0]), order - 1 - len(
                history
            )
            rows = (
                [*history, *[marker] * padding, word, hot_ngram["count"]]
                for marker in (tables.ORIGINAL, tables.COPY)
            )
            original, copy = (pack(*np.array(row)[:, None]) for row in rows)
            yield pa.record_batch(
                [
                    shard_ids,
                    [0] * len(shard_ids),
                    [original] + [copy] * (len(shard_ids) - 1),
                ],
                MESSAGE_SCHEMA,
            )

    return counts_df.mapInArrow(build_messages, from_arrow_schema(MESSAGE_SCHEMA))


def with_backoffs(
    counts_df: DataFrame, sharding: Sharding, smoothing: Smoothing
) -> DataFrame:
    """Return each `shard` with normalised `levels`. Split contexts use their sums across all shards."""

    def compute_masses(levels: Sequence[NgramLevel]) -> np.ndarray:
        return np.concatenate(list(tables.context_masses(levels, smoothing)), axis=1)

    def normalise(shard: pa.Table, replies: pa.Table) -> pa.Table:
        levels = tables.unpack_levels(shard["levels"][0].as_py())
        masses = compute_masses(levels)
        if len(replies):
            _, indices = _find_split_contexts(levels, sharding)
            masses[:, indices] = np.concatenate(
                list(unpack_each(replies.sort_by("shard"))), axis=1
            ).view(float)
        masses_by_level = np.split(
            masses, np.cumsum([len(level.contexts) for level in levels])[:-1], axis=1
        )
        packed_levels = tables.pack_levels(
            tables.normalise_backoffs(levels, masses_by_level, smoothing)
        )
        return pa.table({"shard": shard["shard"], "levels": [packed_levels]})

    replies_df = _group_by_home_shard(counts_df, sharding, compute_masses).applyInArrow(
        _reply_with_sums, from_arrow_schema(MESSAGE_SCHEMA)
    )
    cogrouped = counts_df.groupBy("shard").cogroup(replies_df.groupBy("block"))
    return cogrouped.applyInArrow(normalise, "shard long, levels array<binary>")


def get_split_context_backoffs(shards_df: DataFrame, sharding: Sharding) -> DataFrame:
    """Return one row per home shard with its context keys and their backoff weights."""

    def get_backoffs(levels: Sequence[NgramLevel]) -> np.ndarray:
        return np.concatenate([level.backoffs for level in levels])[None]

    def deduplicate_contexts(messages: pa.Table) -> pa.Table:
        keys, backoffs = np.concatenate(decode_keyed_columns(messages), axis=1)
        keys, first_indices = np.unique(keys, return_index=True)
        return pa.table(
            {
                "shard": messages["shard"][:1],
                "parcel": [pack(np.diff(keys, prepend=0), backoffs[first_indices])],
            }
        )

    return _group_by_home_shard(shards_df, sharding, get_backoffs).applyInArrow(
        deduplicate_contexts, SHARD_SCHEMA
    )


def _find_split_contexts(
    levels: Sequence[NgramLevel], sharding: Sharding
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys of a shard's split contexts and their indices among the contexts of all levels."""
    contexts = [words.T for words in tables.context_words(levels)]
    indices = np.flatnonzero(
        np.concatenate([sharding.is_split(history[0]) for history in contexts])
    )
    keys = np.concatenate([sharding.context_keys(history) for history in contexts])[
        indices
    ]
    sort_order = np.argsort(keys, kind="stable")
    return keys[sort_order], indices[sort_order]


def _group_by_home_shard(
    shards_df: DataFrame,
    sharding: Sharding,
    value_fn: Callable[[Sequence[NgramLevel]], np.ndarray],
) -> GroupedData:
    """Build messages with each shard's values for its split contexts, grouped by home shard."""

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, packed_levels in (
            row
            for batch in batches
            for row in zip(batch["shard"], batch["levels"], strict=True)
        ):
            levels = tables.unpack_levels(packed_levels.as_py())
            keys, indices = _find_split_contexts(levels, sharding)
            yield sharding.homes.address(
                shard_id.as_py(), keys, *value_fn(levels).view(np.int64)[:, indices]
            )

    split_shards_df = shards_df.where(F.col("shard") < sharding.split_shards)
    return split_shards_df.mapInArrow(
        build_messages, from_arrow_schema(MESSAGE_SCHEMA)
    ).groupBy("shard")


def _reply_with_sums(messages: pa.Table) -> pa.Table:
    messages = messages.sort_by("block")
    decoded = decode_keyed_columns(messages)
    keys, *masses = np.concatenate(decoded, axis=1)
    _, inverse = np.unique(keys, return_inverse=True)
    sums = (
        np.bincount(inverse, mass.view(float))[inverse].view(np.int64)
        for mass in masses
    )
    replies = pack_runs(
        lengths_to_offsets([columns.shape[1] for columns in decoded]), *sums
    )
    return pa.table(
        [messages["shard"], messages["block"], replies], schema=MESSAGE_SCHEMA
    )
