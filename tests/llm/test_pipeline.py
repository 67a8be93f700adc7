from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from ordermill.llm.storage import store
from ordermill.session import run_concurrently
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    build_edge_case_documents,
    generate_text,
    count_rows_by,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "source")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 80), "abc"[doc_id % 3]) for doc_id in range(60)
    ]
    low_quality = [
        (100, "too short", "a"),
        (101, "buy now " * 40, "b"),
        (102, None, None),
    ]
    exact_duplicates = [
        (110, generate_text(1, 80), "c"),
        (111, generate_text(2, 80).replace(" ", " \t"), "a"),
        clean[3],
    ]
    near_duplicates = [
        (120, apply_random_edits(generate_text(4, 80), 1, 1), "a"),
        (None, generate_text(5, 80).upper(), "b"),
    ]
    docs = documents(spark, clean + low_quality + exact_duplicates + near_duplicates)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, str(tmp_path)))
        results.append(count_rows_by(docs, *DOCUMENT_COLUMNS))
    assert results[:3] == [
        Counter(clean + exact_duplicates + near_duplicates),
        Counter(clean + near_duplicates),
        Counter(clean),
    ]
    assert count_rows_by(docs, "source") == {("a",): 10, ("b",): 20, ("c",): 30}
    assert count_rows_by(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id"
    ) == count_rows_by(docs, "doc_id")


@pytest.mark.parametrize(
    "rows", [build_edge_case_documents(), []], ids=["odd", "empty"]
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, rows):
    docs = documents(spark, rows)
    stages = [partial(stage, spark, docs, "") for _, stage in corpus_pipeline.STAGES]
    filtered_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = (
        run_concurrently(spark, stages)
    )
    assert all(
        result.dtypes == docs.dtypes
        for result in (filtered_df, exact_deduped_df, near_deduped_df, mixed_df)
    )

    def count_rows_excluding(*indices):
        return Counter(row for i, row in enumerate(rows) if i not in indices)

    assert count_rows_by(filtered_df, *DOCUMENT_COLUMNS) == count_rows_excluding(
        0, 1, 2, 5, 10, 11, 12
    )
    assert count_rows_by(exact_deduped_df, *DOCUMENT_COLUMNS) == count_rows_excluding(
        1, 3, 5, 8
    )
    assert count_rows_by(near_deduped_df, *DOCUMENT_COLUMNS) == count_rows_excluding(
        3, 8, 11, 13
    )
    assert count_rows_by(mixed_df, *DOCUMENT_COLUMNS) <= Counter(3 * rows)
    assert count_rows_by(packed_df.where("piece = 0"), "doc_id") == Counter(
        row[:1] for row in rows
    )
