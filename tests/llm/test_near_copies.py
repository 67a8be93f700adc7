import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from ordermill.llm.near_copies import find_near_duplicates
from ordermill.llm.prefix_tree import PrefixTree
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    id_order,
    tokenize_lowercase,
    build_edge_case_documents,
    generate_text,
    count_rows_by,
)


def compare_all_pairs(rows, threshold_pct, shingle_size):
    tokenized_docs = [tokenize_lowercase(text) for _, text, _ in rows]
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    component_ids = [doc_id for doc_id, _, _ in rows]
    while component_ids != (
        updated_ids := [
            min((component_ids[j] for j in [i, *neighbors]), key=id_order)
            for i, neighbors in enumerate(adjacency)
        ]
    ):
        component_ids = updated_ids
    return Counter(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            component_ids,
            map(len, adjacency),
            strict=True,
        )
    )


def build_corpus():
    words = [f"n{i}" for i in range(200)]
    texts = [
        apply_random_edits(generate_text(1, 90), seed, seed % 5) for seed in range(40)
    ]
    texts += [
        apply_random_edits(generate_text(seed // 3, 20 + seed // 3), seed, seed % 3)
        for seed in range(6, 120)
    ]
    texts += [" ".join(words[start : start + 40]) for start in range(0, 100, 4)]
    texts += [" ".join(words[150 : 150 + length]) for length in (7, 8, 20, 26)]
    texts += [
        f"{generate_text(500 + seed, seed)} {generate_text(0, 50)}"
        for seed in range(25)
    ] + ["la " * 9, "LA " * 30]
    random.Random(12).shuffle(texts)
    return build_edge_case_documents(1500) + [
        (doc_id, text, "s") for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (40, 2)])
def test_components_and_link_counts_match_brute_force(
    spark, small_tasks, percent, width
):
    result_df = find_near_duplicates(
        documents(spark, build_corpus()), percent / 100, width
    )
    expected = compare_all_pairs(build_corpus(), percent, width)
    assert (
        count_rows_by(result_df, "doc_id", "n_shingles", "component_id", "n_links")
        == expected
    )


def test_disabling_link_counts_preserves_components(spark, small_tasks):
    result_df = find_near_duplicates(
        documents(spark, build_corpus()), count_links=False
    )
    expected = Counter(
        row[:3] for row in compare_all_pairs(build_corpus(), 75, 5).elements()
    )
    assert count_rows_by(result_df, "doc_id", "n_shingles", "component_id") == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_prefix_tree_pruning_preserves_all_matching_pairs(threshold):
    rng = random.Random(13)
    token_sets = [set(rng.sample(range(9), rng.randint(1, 8))) for _ in range(150)]
    sizes = np.array([len(tokens) + rng.randrange(2) for tokens in token_sets])
    token_arrays = [np.array(sorted(tokens)) for tokens in token_sets]
    matches = PrefixTree(token_arrays, sizes, 9).search(token_arrays, sizes, threshold)
    assert sorted(
        (member, probe) for member, probes in matches for probe in probes
    ) == [
        (i, j)
        for i, left in enumerate(token_sets)
        for j, right in enumerate(token_sets)
        if len(left & right) >= threshold * int(sizes[i] + sizes[j] - len(left & right))
    ]
