"""Helpers for slicing texts that are encoded as binary arrays of word hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.llm.words import lengths_to_offsets

WORD_TYPE = np.dtype(np.uint32)


def slice_words(words_col: str, start: Column, end: Column) -> Column:
    word_bytes = WORD_TYPE.itemsize
    return F.substr(
        words_col,
        (start * word_bytes + 1).cast("int"),
        ((end - start) * word_bytes).cast("int"),
    )


class Texts(NamedTuple):
    """The concatenated word hashes of several texts, with the offsets between texts in `bounds`."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        lengths = pc.binary_length(values).to_numpy() // WORD_TYPE.itemsize
        return cls(
            np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), WORD_TYPE),
            lengths_to_offsets(lengths),
        )

    def windows(
        self, text_ids: np.ndarray, starts: np.ndarray, width: int, padding: int
    ) -> np.ndarray:
        """Returns a row of `width` words from each start, filling positions outside the text with `padding`."""
        margin = np.zeros(width, np.int64)
        rows = sliding_window_view(np.concatenate([margin, self.words, margin]), width)
        rows = rows[self.bounds[text_ids] + starts + width]
        columns = np.arange(width)
        rows[
            (columns < -starts[:, None])
            | (columns >= (np.diff(self.bounds)[text_ids] - starts)[:, None])
        ] = padding
        return rows
