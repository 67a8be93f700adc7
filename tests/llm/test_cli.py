"""CLI tests. All documents, pages and credentials are synthetic."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm.cli import main
from ordermill.llm.queries import TOKENIZER
from tests.faults import stopping_at
from tests.llm.corpus import documents, apply_random_edits, generate_text, count_rows_by


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command, expanding `@` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def read(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_pipeline_converts_documents_to_packed_sequences(spark, tmp_path, run, read):
    clean_docs = [
        (doc_id, generate_text(doc_id, 80), "ab"[doc_id % 2]) for doc_id in range(6)
    ]
    overlapping_doc = (6, f"{generate_text(6, 80)} {generate_text(0, 80)}", "a")
    rejected_docs = [
        (10, "too short", "a"),
        (11, generate_text(2, 80), "a"),
        (12, apply_random_edits(generate_text(4, 80), 1, 1), "a"),
    ]
    documents(spark, [*clean_docs, overlapping_doc, *rejected_docs]).write.parquet(
        str(tmp_path / "raw")
    )

    run("filter-quality @raw @good")
    run("drop-copies @good @distinct")
    run("drop-near-copies @distinct @dissimilar")
    run("remove-passages @dissimilar @original")
    assert count_rows_by(read("original"), "doc_id", "text", "source") == Counter(
        [*clean_docs, (6, f"{generate_text(6, 80)} ", "a")]
    )

    run("mix @original @mixed --weight a=1 --budget 10 --max-epochs 2")
    run(f"pack @mixed {os.environ['TOKENIZER_DIR']}/{TOKENIZER} @sequences --end-id 1")
    assert count_rows_by(read("sequences"), F.explode("doc_ids")) == {
        (0,): 2,
        (2,): 2,
        (4,): 2,
        (6,): 2,
    }


def test_allowed_pages_round_trip_through_warc(spark, tmp_path, run, read):
    pages = [
        (1, "http://example.org/en/", "<p>one</p>"),
        (2, "http://ads.example.org/", "<p>two</p>"),
        (3, None, None),
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages")
    )
    (tmp_path / "rules.csv").write_text(
        "host,path,verdict\norg,/,allow\nads.example.org,,block\n"
    )

    run("filter-urls @pages @rules.csv @allowed --default block")
    run("write-warc @allowed @archives --date 2024-05-01T00:00:00Z")
    run("read-warc @archives @records")
    assert count_rows_by(
        read("records"), "page_id", "url", F.col("payload").cast("string")
    ) == Counter(pages[:1])


def test_saved_model_scores_training_text_above_reversed_text(
    spark, tmp_path, run, read
):
    train_text = generate_text(1, 200)
    documents(spark, [(1, train_text, None)]).write.parquet(str(tmp_path / "training"))
    reversed_text = " ".join(reversed(train_text.split()))
    documents(spark, [(1, train_text, None), (2, reversed_text, None)]).write.parquet(
        str(tmp_path / "new")
    )

    run("train-model @training @model --order 2")
    run("score @new @model @scores")
    assert [
        row.doc_id for row in read("scores").orderBy(F.desc("score")).collect()
    ] == [1, 2]


def test_failed_command_leaves_no_output_and_existing_output_is_not_overwritten(
    spark, tmp_path, run, read
):
    documents(spark, [(1, "token=hunter22", None), (2, None, None)]).write.parquet(
        str(tmp_path / "raw")
    )
    with stopping_at("/secrets"):
        run("find-secrets @raw @secrets")
    assert not (tmp_path / "secrets").exists()

    run("find-secrets @raw @secrets")
    with pytest.raises(FileExistsError):
        run("find-secrets @raw @secrets")
    assert count_rows_by(read("secrets"), "*") == {(1, "assign", 6, 14): 1}
