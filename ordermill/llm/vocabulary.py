"""Assign ids to the words of a corpus in descending order of frequency. Unknown words get id 0.

The vocabulary is never truncated and stays distributed. Because ids are ordered by frequency, a
word's count can be derived from its id using a table with one entry per distinct count, which has
fewer than sqrt(2N) entries for N tokens.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.llm.blocks import Block, Corpus
from ordermill.llm.key_tables import SHARD_SCHEMA, KeyTable, ValueLookup, count_keys
from ordermill.llm.parcels import pack, unpack_each
from ordermill.llm.storage import PACKED_WRITE_OPTIONS, store
from ordermill.llm.words import lengths_to_offsets

# Key of the end-of-document token. Words are keyed by their hash.
_END_TOKEN = 0


class Ranking(NamedTuple):
    """Word frequency classes, with the count, first word id and cumulative token offset of each class."""

    counts: np.ndarray
    first_ids: np.ndarray
    first_tokens: np.ndarray

    @classmethod
    def of(cls, histogram: Sequence[tuple[int, int]]) -> "Ranking":
        """Build a ranking from (count, number of words with that count) pairs."""
        counts, class_sizes = np.array(
            [(0, 1), *sorted(histogram, reverse=True)], np.int64
        ).T
        return cls(
            counts,
            lengths_to_offsets(class_sizes),
            lengths_to_offsets(counts * class_sizes),
        )

    @property
    def n_tokens(self) -> int:
        return int(self.first_tokens[-1])

    @property
    def n_words(self) -> int:
        return int(self.first_ids[-1]) - 1

    def words_seen(self, frequency: int) -> int:
        return int(np.diff(self.first_ids)[self.counts == frequency].sum())

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self._class_of(ids)]

    def tokens_before(self, ids: np.ndarray) -> np.ndarray:
        """Return, for each id, the total count of all words with a lower id."""
        class_indices = self._class_of(ids)
        return (
            self.first_tokens[class_indices]
            + (ids - self.first_ids[class_indices]) * self.counts[class_indices]
        )

    def _class_of(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, "right") - 1


class Vocabulary(NamedTuple):
    ids: KeyTable
    ranking: Ranking


def build_vocabulary(corpus: Corpus) -> Vocabulary:
    """Build the vocabulary, including the end token, from documents with a nonzero tag."""
    with count_keys(corpus, _tagged_tokens, keys_per_word=0.5) as word_counts:
        histograms = store(
            word_counts.rows.mapInArrow(
                _build_count_histograms, "shard long, count long, words long"
            )
        )
        ranking = Ranking.of(histograms.groupBy("count").agg(F.sum("words")).collect())
        shard_offset = F.sum("words").over(
            Window.partitionBy("count").orderBy("shard")
        ) - F.col("words")

        def assign_ids(shard: pa.Table, histogram: pa.Table) -> pa.Table:
            return _assign_word_ids(shard, histogram.sort_by("count"), ranking)

        histograms_by_shard = histograms.withColumn("earlier", shard_offset).groupBy(
            "shard"
        )
        word_ids = (
            word_counts.rows.groupBy("shard")
            .cogroup(histograms_by_shard)
            .applyInArrow(assign_ids, SHARD_SCHEMA)
        )
        return Vocabulary(
            KeyTable(store(word_ids, PACKED_WRITE_OPTIONS), word_counts.space), ranking
        )


def distinct_tokens(block: Block) -> np.ndarray:
    """Return the lookup keys that `token_ids` needs: the block's distinct words and the end token."""
    return np.append(block.vocabulary, _END_TOKEN)


def token_ids(block: Block, lookup_ids: ValueLookup) -> np.ndarray:
    """Return the block's word ids as a flat array, with the end token's id after each document."""
    ids = lookup_ids(distinct_tokens(block))
    return np.insert(ids[block.codes], np.cumsum(block.lengths), ids[-1])


def _tagged_tokens(block: Block) -> np.ndarray:
    is_tagged = block.tags.to_numpy() != 0
    return np.append(
        block.vocabulary[block.codes[np.repeat(is_tagged, block.lengths)]],
        np.full(is_tagged.sum(), _END_TOKEN),
    )


def _build_count_histograms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, (_, counts) in zip(
            batch["shard"].to_pylist(), unpack_each(batch), strict=True
        ):
            counts, words_per_count = np.unique(counts, return_counts=True)
            yield pa.record_batch(
                {
                    "shard": np.full(len(counts), shard),
                    "count": counts,
                    "words": words_per_count,
                }
            )


def _assign_word_ids(
    shard: pa.Table, histogram: pa.Table, ranking: Ranking
) -> pa.Table:
    key_deltas, counts = next(unpack_each(shard))
    class_indices = 1 + np.searchsorted(
        -ranking.counts[1:], -histogram["count"].to_numpy()
    )
    class_sizes = histogram["words"].to_numpy()
    id_offsets = (
        ranking.first_ids[class_indices]
        + histogram["earlier"].to_numpy()
        - lengths_to_offsets(class_sizes)[:-1]
    )
    ids = np.empty_like(counts)
    ids[np.argsort(counts, kind="stable")] = np.repeat(
        id_offsets, class_sizes
    ) + np.arange(len(counts))
    return pa.table({"shard": shard["shard"], "parcel": [pack(key_deltas, ids)]})
