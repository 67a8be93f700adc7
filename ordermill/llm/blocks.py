"""Blocks of documents, tokenized and hashed once for jobs that make multiple passes over a corpus.

A block has about one word for every 16 bytes of `spark.sql.files.maxPartitionBytes`, plus at most one
document. Shards and tiles are sized the same way, so that setting bounds the memory of every Python task.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.expressions import null_to_empty
from ordermill.llm.parcels import pack, unpack
from ordermill.llm.storage import PACKED_WRITE_OPTIONS, store_briefly
from ordermill.llm.words import lengths_to_offsets, split_words, text_chunks

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "size": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "tags": pa.list_(pa.int64()),
        "vocabulary": pa.binary(),
        "codes": pa.binary(),
        "lengths": pa.binary(),
    }
)
_CONFIG_BYTES_PER_WORD = 16
_TEXT_BYTES_PER_WORD = 6
_ROW_BITS = 33
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Block(NamedTuple):
    """Dictionary-encoded documents with row numbers starting at `first_row`. `vocabulary[codes]` gives the word hashes."""

    first_row: int
    doc_ids: pa.Array
    tags: pa.Array
    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def at(cls, batch: pa.RecordBatch | pa.Table, index: int) -> "Block":
        arrays = (
            unpack(batch[name][index].as_py())[0]
            for name in ("vocabulary", "codes", "lengths")
        )
        return cls(
            batch["block"][index].as_py(),
            batch["doc_ids"][index].values,
            batch["tags"][index].values,
            *arrays
        )


class Corpus(NamedTuple):
    """Materialized blocks and their total `size`: the word count plus the document count."""

    blocks: DataFrame
    size: int

    def map(
        self, func: Callable[[Block], pa.RecordBatch], schema: pa.Schema
    ) -> DataFrame:
        return self.blocks.mapInArrow(
            lambda batches: (
                func(Block.at(batch, index))
                for batch in batches
                for index in range(len(batch))
            ),
            from_arrow_schema(schema),
        )


def words_per_task(spark: SparkSession) -> int:
    """Return the approximate number of words, keys or n-grams a task holds in memory at once."""
    return max(1, spark._jconf.filesMaxPartitionBytes() // _CONFIG_BYTES_PER_WORD)


@contextmanager
def word_blocks(docs: DataFrame, tag: Column) -> Iterator[Corpus]:
    """Tokenize `docs` into blocks of 63-bit word hashes, lowercasing ASCII only. Each document keeps an integer `tag`."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        tag.cast("long").alias("tag"),
        null_to_empty("text").alias("text"),
    )
    tokenize = partial(
        _split_blocks,
        chunk_bytes=words_per_task(docs.sparkSession) * _TEXT_BYTES_PER_WORD,
    )
    with store_briefly(
        texts.mapInArrow(tokenize, from_arrow_schema(_BLOCK_SCHEMA)),
        PACKED_WRITE_OPTIONS,
    ) as blocks:
        yield Corpus(blocks, blocks.agg(F.sum("size")).first()[0] or 0)


def get_word_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and the position within that document for each word in a block."""
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        doc_indices,
        np.arange(len(doc_indices)) - lengths_to_offsets(lengths)[doc_indices],
    )


def rolling_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 63-bit hash of the `window_size` words starting at each position, zero-padded at the end.

    Uses a polynomial hash modulo 2**64, computed from prefix sums so its cost doesn't depend on the window size.
    """
    padded = np.concatenate([word_hashes, np.zeros(window_size, np.int64)]).view(
        np.uint64
    )
    weighted = padded * np.cumprod(np.full(len(padded), _ODD_MULTIPLIER, np.uint64))
    prefix_sums = np.cumsum(weighted) - weighted
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(_ODD_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    return hash_integers(
        (prefix_sums[window_size:] - prefix_sums[:-window_size]) * inverse_powers
    )


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers uniformly into the range [0, 2**63)."""
    mixed = values.view(np.uint64) * np.uint64(_ODD_MULTIPLIER)
    return ((mixed ^ mixed >> 32) * np.uint64(_ODD_MULTIPLIER) >> 1).view(np.int64)


def _split_blocks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_row = TaskContext.get().partitionId() << _ROW_BITS
    for chunk in text_chunks(batches, chunk_bytes):
        words = split_words(pc.ascii_lower(chunk["text"]))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = (
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64) >> 1
        ).view(np.int64)
        doc_columns = (
            to_list_array(chunk[name], [len(chunk)]) for name in ("doc_id", "tag")
        )
        packed = ([pack(column)] for column in (hashes, words.codes, words.lengths))
        yield pa.record_batch(
            [[first_row], [len(words.codes) + len(chunk)], *doc_columns, *packed],
            _BLOCK_SCHEMA,
        )
        first_row += len(chunk)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.Array:
    """Build an Arrow list array by splitting `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.asarray(lengths, np.int64)), values
    )
