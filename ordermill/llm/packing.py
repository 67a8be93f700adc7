"""Pack document pieces into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece. A subset-sum search over the other lengths, using
an integer as a bitset, finds the pieces that fill it best, and those are removed. Starting
with the longest saves the short pieces for the end, where they fill the last gaps.

Pieces are hash-partitioned into pools of bounded size that are packed in parallel. Every pool has
the corpus's length distribution, so this costs about one partially filled sequence per pool.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.rows import pack_passthrough, unpack_passthrough
from ordermill.llm.storage import store
from ordermill.session import get_shuffle_partitions

_POOL_BITS = 32


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 50_000) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, replacing existing columns with those names.

    The pieces of a sequence are contiguous from offset 0 and fit within `capacity`. Duplicate
    rows are packed separately. A row whose length is null, below 1 or above the capacity gets nulls.
    Packing tasks receive only lengths, about `pool_size` at a time, regardless of row width.
    """
    length = F.col("length").cast("long")
    indexed = store(
        pieces.select(
            pack_passthrough(pieces.columns),
            length,
            F.monotonically_increasing_id().alias("row"),
        )
    )
    num_pools = max(1, math.ceil(indexed.count() / pool_size))
    valid_pieces = indexed.where(length.between(1, capacity))
    pooled = valid_pieces.select(
        "row", "length", F.pmod(F.xxhash64("row"), F.lit(num_pools)).alias("pool")
    )
    # Repartition explicitly: pools are small but CPU-heavy, and AQE would coalesce many into one task based on size.
    pooled = pooled.repartition(
        get_shuffle_partitions(pieces.sparkSession), "pool"
    ).groupBy("pool")

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity)

    assignments = pooled.applyInArrow(pack, "row long, sequence_id long, offset long")
    return unpack_passthrough(
        indexed.join(assignments, "row", "left"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated `ids` of its pieces and their `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def fill_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each packed bin as a list of indices into `lengths`."""
    indices_by_length: dict[int, list[int]] = defaultdict(list)
    for index, length in enumerate(lengths):
        indices_by_length[length].append(index)
    available = sorted(indices_by_length)

    def pop_index(length: int) -> int:
        if len(indices_by_length[length]) == 1:
            del available[bisect_left(available, length)]
        return indices_by_length[length].pop()

    while available:
        longest = available[-1]
        first_index = pop_index(longest)
        yield [
            first_index,
            *map(
                pop_index,
                _find_best_fit_subset(available, indices_by_length, capacity - longest),
            ),
        ]


def _find_best_fit_subset(
    available: list[int], indices_by_length: Mapping[int, list[int]], capacity: int
) -> list[int]:
    """Return the available item lengths with the largest sum that fits in `capacity`.

    Bit n of `slack_bits` is set if the lengths tried so far can leave a slack of n. Longer items are tried
    first, and the search stops at the first exact fit.
    """
    slack_bits = 1 << capacity
    history: list[tuple[int, int]] = []
    for position in reversed(range(bisect_right(available, capacity))):
        length = available[position]
        for _ in indices_by_length[length]:
            next_bits = slack_bits | slack_bits >> length
            if next_bits == slack_bits:
                break
            history.append((length, slack_bits))
            slack_bits = next_bits
        if slack_bits & 1:
            break

    target_bit = slack_bits & -slack_bits
    selected = []
    for length, previous_bits in reversed(history):
        if not previous_bits & target_bit:
            selected.append(length)
            target_bit <<= length
    return selected


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool into sequences, sorting it first so that task retries produce the same result."""
    pool = pool.sort_by("row")
    lengths = pool["length"].to_pylist()
    sequence_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for sequence_id, indices in enumerate(
        fill_bins(lengths, capacity), pool["pool"][0].as_py() << _POOL_BITS
    ):
        offset = 0
        for index in indices:
            sequence_ids[index], offsets[index] = sequence_id, offset
            offset += lengths[index]
    return pa.table(
        {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
    )
