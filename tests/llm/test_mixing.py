import random
from collections import Counter, defaultdict

import pytest

from ordermill.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    documents,
    build_edge_case_documents,
    generate_text,
    split,
    count_rows_by,
)


def build_corpus():
    rng = random.Random(5)
    sources = rng.choices(["hot", "B", "d", "e", "tiny"], [60, 14, 14, 10, 1], k=600)
    regular_docs = [
        (doc_id, generate_text(doc_id, rng.randrange(90)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*build_edge_case_documents(), *regular_docs, (999, " ", "blank")]


def compute_redistributed_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source
            for source in sizes
            if source not in capped and scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return {
                source: 3 * size if source in capped else scale * weights[source]
                for source, size in sizes.items()
            }
        capped |= over_cap


def test_each_source_is_sampled_to_within_one_document_of_target(spark, small_tasks):
    rows, sizes = build_corpus(), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(split(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    )

    plan = plan_mix(documents(spark, rows), (1, 2, 3)).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(split(text))) for doc_id, text, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(
            row.copies <= 3 and abs(row.copies - target / max(sizes[source], 1)) < 1
            for row in source_rows
        )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = documents(spark, build_corpus())
    weights = {"hot": 1, "B": 1, None: 0.1}
    planned_counts = Counter()
    for row in plan_mix(docs_df, weights, budget=0.5).collect():
        planned_counts[row.doc_id, row.source] += row.copies
    assert (
        count_rows_by(
            mix_sources(docs_df.repartition(5), weights, budget=0.5), "doc_id", "source"
        )
        == +planned_counts
    )
    assert {source for _, source in +planned_counts} == set(weights)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="weight"):
        plan_mix(documents(spark, []), (1, -1))
