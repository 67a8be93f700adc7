"""Serialize integer columns into a single compressed binary value.

A corpus has about as many n-grams as words. As Spark rows they would be several times the size of
the text, so everything one task sends to another is batched into one payload (`parcel`). Its bytes are
grouped by significance into byte planes, so small integers compress to little more than their entropy.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# A request from a document block to a table shard, or the shard's response.
MESSAGE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "block": pa.int64(), "parcel": pa.binary()}
)


def pack(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns into one compressed payload."""
    return pack_runs([0, len(columns[0])], *columns)[0]


def pack_runs(offsets: np.ndarray | list[int], *columns: np.ndarray) -> list[bytes]:
    """Serialize the rows between each pair of consecutive offsets into a separate payload."""
    matrix = np.stack(columns, dtype="<i8")
    widths = bytes(
        (int(max_value).bit_length() + 7) // 8
        for max_value in matrix.view("<u8").max(axis=1, initial=1)
    )
    planes = np.ascontiguousarray(_to_byte_planes(matrix)[_used_bytes_mask(widths)])
    compress = zstandard.ZstdCompressor(level=1).compress
    chunks = (
        np.ascontiguousarray(planes[:, start:stop]) for start, stop in pairwise(offsets)
    )
    return [
        compress(bytes([len(widths)]) + widths + chunk.tobytes()) for chunk in chunks
    ]


def unpack(parcel: bytes) -> np.ndarray:
    """Deserialize a payload into a matrix with one row per packed column."""
    decompressed = zstandard.decompress(parcel)
    widths = decompressed[1 : 1 + decompressed[0]]
    planes = np.frombuffer(decompressed, np.uint8, offset=1 + len(widths)).reshape(
        sum(widths), -1
    )
    matrix = np.zeros((len(widths), planes.shape[1]), "<i8")
    _to_byte_planes(matrix)[_used_bytes_mask(widths)] = planes
    return matrix


def unpack_each(messages: pa.Table) -> Iterator[np.ndarray]:
    return (unpack(payload.as_py()) for payload in messages["parcel"])


def address(
    block_id: int, shard_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build one `MESSAGE_SCHEMA` row per destination shard of a block. Input rows must be sorted by `shard_ids`."""
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    payloads = pack_runs([*starts.tolist(), len(shard_ids)], *columns)
    return pa.record_batch(
        [shard_ids[starts], np.full(len(starts), block_id), payloads], MESSAGE_SCHEMA
    )


def query_shards(
    shards: DataFrame,
    requests: DataFrame,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Call `handler` with each requested shard's row, if it has one, and the requests routed to it.

    The `replicas` column in both inputs sets how many calls a hot shard's requests are split across.
    """
    replicated = shards.withColumn(
        "replica", F.explode(F.sequence(F.lit(0), F.col("replicas").cast("long") - 1))
    )
    salted = requests.select(
        *MESSAGE_SCHEMA.names,
        F.pmod(F.xxhash64("block"), F.col("replicas")).alias("replica")
    )
    grouped = replicated.groupBy("shard", "replica").cogroup(
        salted.groupBy("shard", "replica")
    )
    return grouped.applyInArrow(
        lambda shard, messages: (
            handler(shard, messages) if len(messages) else schema.empty_table()
        ),
        from_arrow_schema(schema),
    )


def _to_byte_planes(matrix: np.ndarray) -> np.ndarray:
    return matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)


def _used_bytes_mask(widths: bytes) -> np.ndarray:
    return np.arange(8) < np.frombuffer(widths, np.uint8)[:, None]
