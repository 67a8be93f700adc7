"""Tokenize text within a task, in chunks of bounded byte size."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Fixed per-row overhead, so that chunks of empty texts are also bounded.
_ROW_BYTES = 32


class Words(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each token's vocabulary index, and the token count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Tokenize non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(pa.array(is_word)).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]),
    )


def text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each chunk's `text` exceeds `chunk_bytes` by at most one document.

    Unused memory is released after each chunk, since Arrow's pool would otherwise hold it for the worker's lifetime.
    """
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], chunk_bytes
                pa.default_memory_pool().release_unused()
    if pending:
        yield pa.concat_batches(pending)
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets
