"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from ordermill.llm.expressions import null_to_empty
from ordermill.llm.words import lengths_to_offsets, split_words, text_chunks

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_CHUNK_BYTES = 4 << 20
_CALL_BYTES = 512 << 10
_WORD_CACHE_SIZE = 1_000_000
_WHITESPACE_PROBE = " It's  a\ttest,\n\n12 34 - - naïve\r\n\x0b\x0cend. "


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents and return one row per piece.

    Each row has the `doc_id`, the `piece` index, its `start` offset in the document, its `length` and
    its token `ids`, packed as little-endian 32-bit integers.

    `end_id` is appended to each document and no other special tokens are added, so null or empty text
    yields one token. Only documents longer than `max_length` are split, into full-length pieces and a
    remainder. Duplicate rows each produce their own pieces.

    `tokenizer_path` points to a `tokenizers` JSON file, which is broadcast to the executors.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, tokenizer_broadcast, end_id, max_length),
        from_arrow_schema(_PIECES_SCHEMA),
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per word when doing so does not change the output.

    A tokenizer that discards whitespace gives a word the same ids regardless of context. In that case
    each distinct word is encoded once and cached, so most words only need a lookup.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids = self._encode_each(pa.array([_WHITESPACE_PROBE]))
        per_word_ids = self._encode_each(pa.array(_WHITESPACE_PROBE.split()))
        self._by_word = full_text_ids.flatten() == per_word_ids.flatten()
        self._words = pa.array([], pa.large_string())
        self._ids = full_text_ids[:0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = split_words(texts)
        ids = self._encode_distinct(words.vocabulary.cast(pa.large_string())).take(
            words.codes
        )
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[lengths_to_offsets(words.lengths)],
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        is_cache_miss = cache_indices < 0
        new_words = words.filter(pa.array(is_cache_miss))
        cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_each(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[:_WORD_CACHE_SIZE]
        self._ids = ids[:_WORD_CACHE_SIZE]
        return ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        id_arrays = [pa.array([], pa.large_list(pa.uint32()))]
        for chunk in text_chunks([pa.record_batch({"text": texts})], _CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                chunk["text"].to_pylist(), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
            )
        return pa.concat_arrays(id_arrays)


def _tokenize_batches(
    tokenizer_broadcast: Broadcast,
    end_id: int,
    max_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in tokenizer_broadcast.value:
        tokenizer_broadcast.value["encoder"] = Encoder(
            tokenizer_broadcast.value["definition"]
        )
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        ids, offsets = tokenizer_broadcast.value["encoder"].encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(TOKEN_ID_DTYPE, copy=False)
        doc_ranges = pairwise((offsets + np.arange(len(offsets))).tolist())
        pieces = []
        for doc_id, (doc_start, doc_end) in zip(
            chunk["doc_id"].to_pylist(), doc_ranges, strict=True
        ):
            for piece_index, start in enumerate(range(doc_start, doc_end, max_length)):
                piece = ids[start : min(start + max_length, doc_end)]
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start - doc_start,
                        len(piece),
                        piece.tobytes(),
                    )
                )
        yield pa.record_batch(list(zip(*pieces, strict=True)), _PIECES_SCHEMA)
