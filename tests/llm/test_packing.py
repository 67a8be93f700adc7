import math
import os
import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ordermill.llm.packing import assemble_sequences, fill_bins, pack_pieces
from ordermill.llm.tokens import Encoder, tokenize_pieces
from tests.llm.corpus import (
    documents,
    build_edge_case_documents,
    generate_text,
    count_rows_by,
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encodings_match_tokenizer_ids(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(9)
    encoder = Encoder(tokenizer.to_str())
    fragments = [
        " ",
        "\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "\u0301",
        "e",
        "It",
        "'s",
        "ΟΔΟΣ",
        "İ",
        "42",
        "...",
        "😀",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = ["".join(rng.choices(fragments, k=length)) for length in range(100)]
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_each_bin_is_optimally_filled_given_longest_remaining_item():
    rng = random.Random(10)
    for _ in range(60):
        lengths = rng.choices(range(1, 31), k=10)
        remaining = Counter(lengths)
        for items in fill_bins(lengths, 50):
            *others, longest = sorted(remaining.elements())
            sums = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert sum(lengths[item] for item in items) == max(
                total for total in sums if total <= 50
            )
            remaining.subtract(lengths[item] for item in items)
        assert not any(remaining.values())


def test_bin_count_is_near_optimal_for_realistic_lengths():
    rng = random.Random(11)
    lengths = [int(rng.lognormvariate(6.5, 1.1)) % 4096 + 1 for _ in range(5000)]
    assert len(list(fill_bins(lengths, 4096))) <= math.ceil(sum(lengths) / 4096) + 1


def test_packed_sequences_preserve_all_document_tokens(spark):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    rows = (
        build_edge_case_documents()
        + [(1, "a " * 63, None), (2, "a " * 64, None)]
        + [(n, generate_text(n, n % 17), None) for n in range(3, 99)]
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        )

    packed_df = pack_pieces(
        tokenize_pieces(documents(spark, rows), tokenizer_path, 1, 64),
        64,
        pool_size=100,
    )
    pieces = packed_df.orderBy("offset").collect()
    assert (
        Counter(
            (piece.doc_id, piece.piece, piece.start, bytes(piece.ids))
            for piece in pieces
        )
        == expected
    )
    for sequence in assemble_sequences(packed_df).collect():
        sequence_pieces = [
            piece for piece in pieces if piece.sequence_id == sequence.sequence_id
        ]
        *offsets, length = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert (sequence.offsets, sequence.ids) == (
            offsets,
            b"".join(piece.ids for piece in sequence_pieces),
        )
        assert length <= 64


def test_pieces_with_invalid_length_get_null_offset(spark):
    pieces_df = spark.createDataFrame(
        [(None, "x"), (0, "x"), (11, "x"), (10, "x")], "length int, offset string"
    )
    assert set(count_rows_by(pack_pieces(pieces_df, 10), "length", "offset")) == {
        (None, None),
        (0, None),
        (11, None),
        (10, 0),
    }
