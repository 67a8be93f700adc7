import hashlib
from functools import partial

import duckdb
import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.session import run_concurrently
from tests.comparison import assert_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["exact_copies", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = query(spark, data_dir)
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = queries.language_model_scores(spark, data_dir).where("held_out")
    score, baseline = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert baseline < score < 0


def test_assignment_span_covers_full_match(spark, tmp_path):
    # The credentials are fake test values.
    text = f"😀 Token = '{'a' * 24}' secret=short AKIA{'Z' * 16}"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:35,hex:11:35,access:50:70"
    expected = 1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans
    assert_rows(queries.secret_spans(spark, str(tmp_path)), [expected])


def test_empty_tables_give_empty_results(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string",
        "pages": "page_id long, url string, html string",
    }
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    standalone_queries = (
        queries.url_verdicts,
        queries.repeated_passages,
        queries.secret_spans,
        queries.archived_pages,
        queries.language_model_scores,
    )
    results = run_concurrently(
        spark, [partial(query, spark, str(tmp_path)) for query in standalone_queries]
    )
    assert [result.collect() for result in results] == [[]] * len(results)
