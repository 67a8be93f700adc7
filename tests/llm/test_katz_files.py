import pytest

from ordermill.llm.katz import train_model
from ordermill.llm.katz_files import load_model, save_model
from ordermill.sources.scratch import scratch_scope
from tests.llm.corpus import documents, generate_text
from tests.llm.test_katz import ReferenceKatzModel
from tests.settings import changed_settings


def build_numbered_documents(spark, texts):
    return documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(texts)])


def test_saved_model_is_independent_of_scratch_tables_and_training_config(
    spark, tmp_path
):
    texts = [
        " ".join(
            f"{word} of the end" for word in generate_text(seed, 60, 10**9).split()
        )
        for seed in range(40)
    ]
    with scratch_scope(), changed_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "16000"}
    ):
        save_model(
            train_model(build_numbered_documents(spark, texts[:30])),
            str(tmp_path / "model"),
        )

    model = load_model(spark, str(tmp_path / "model"))
    assert model.sharding.hot_grams
    scores = (
        model.score(build_numbered_documents(spark, texts[25:]), passes=1)
        .orderBy("doc_id")
        .collect()
    )
    expected = list(map(ReferenceKatzModel(texts[:30], 3).score, texts[25:]))
    assert [row.score for row in scores] == pytest.approx(expected, rel=1e-9)


def test_model_trained_on_empty_corpus_can_be_saved_and_loaded(spark, tmp_path):
    save_model(
        train_model(build_numbered_documents(spark, [])), str(tmp_path / "model")
    )
    scores_df = load_model(spark, str(tmp_path / "model")).score(
        build_numbered_documents(spark, ["a b"]), passes=1
    )
    assert [(row.n_tokens, row.n_known, row.score) for row in scores_df.collect()] == [
        (3, 0, 0.0)
    ]
