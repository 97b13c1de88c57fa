"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import random
import sys

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    prose,
    create_df,
    with_extra_columns,
)
from tests.llm.test_toxicity import insulting
from tests.support import SimulatedCrash, crash_on_call
from turnstile import files
from turnstile.llm.tables import SCHEMAS
from turnstile.scratch import get_scratch_root, scratch_scope

RNG = random.Random(0)
QUESTION = prose(RNG, 30)
LONG = prose(RNG, 30_000)
CLEAN_TEXTS = [*(prose(RNG, 100) for _ in range(200)), LONG, *EDGE_CASE_TEXTS]
TOXIC_TEXTS = [insulting(RNG, 100) for _ in range(60)]
TEXTS_TO_DROP = [
    CLEAN_TEXTS[0],
    apply_random_edits(RNG, LONG, 50),
    f"{prose(RNG, 100)} {QUESTION}",
]
PII_TEXT = "write to jo@mail.example.com"


def write_corpus(spark, corpus_dir, texts):
    docs = [(doc_id, text, None, "web", None) for doc_id, text in enumerate(texts)]
    tables = {
        "documents": docs + docs[:2],
        "labels": [
            (doc_id, 1, int(text in TOXIC_TEXTS)) for doc_id, text in enumerate(texts)
        ],
        "benchmark": [(0, QUESTION)],
    }
    for name, rows in tables.items():
        df = with_extra_columns(
            create_df(spark, SCHEMAS[name], rows), "score", "component_id", "spans"
        )
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, [*CLEAN_TEXTS, PII_TEXT, *TOXIC_TEXTS, *TEXTS_TO_DROP]
        ),
    )
    actual = collect_by_id(result_df)
    assert {doc_id: row.text for doc_id, row in actual.items()} == dict(
        enumerate([*CLEAN_TEXTS, "write to [EMAIL]"])
    )
    for row in actual.values():
        assert (row.source, row.score, row.component_id, row.spans) == (
            "web",
            "extra",
            "extra",
            "extra",
        )
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert row.n_tokens == len(row.token_ids) and bool(row.n_tokens) == bool(
            (row.text or "").strip()
        )


def test_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (
        result_df.columns[-2:] == ["token_ids", "n_tokens"]
        and result_df.collect() == []
    )


@pytest.fixture
def stages_run(monkeypatch):
    """Replace the stages with three stubs that each drop one document, and record which run."""
    executed_stages = []

    def make_stub_stage(index):
        def stage(spark, docs, sf_dir):
            executed_stages.append(index)
            return docs.where(f"doc_id != {index}")

        return f"without_{index}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(index) for index in range(3)]
    )
    return executed_stages


def test_keeps_only_final_output_in_scratch_storage(spark, tmp_path, stages_run):
    corpus_dir = write_corpus(spark, tmp_path, list("abcd"))
    scratch_root = get_scratch_root(spark)
    initial_entries = files.list_names(spark, scratch_root)
    with scratch_scope():
        assert list(collect_by_id(corpus_pipeline.run(spark, corpus_dir))) == [3]
        assert len(files.list_names(spark, scratch_root)) == len(initial_entries) + 1
    assert files.list_names(spark, scratch_root) == initial_entries


def test_failed_job_resumes_after_last_completed_stage(
    spark, tmp_path, stages_run, monkeypatch
):
    corpus_dir = write_corpus(spark, tmp_path / "first", list("abcd"))
    work_dir = str(tmp_path / "work")
    crash_on_call(monkeypatch, files, "write_text", call=2)
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.resume(spark, corpus_dir, work_dir)
    stage_outputs = corpus_pipeline.resume(spark, corpus_dir, work_dir)
    assert stages_run == [0, 1, 1, 2]
    assert [df.count() for df in stage_outputs.values()] == [4, 2, 1]

    other_corpus_dir = write_corpus(spark, tmp_path / "second", list("wxyz"))
    assert (
        corpus_pipeline.resume(spark, other_corpus_dir, work_dir)["without_2"]
        .first()
        .text
        == "z"
    )


def test_cli_fails_fast_if_output_exists(spark, tmp_path, stages_run, monkeypatch):
    corpus_dir = write_corpus(spark, tmp_path, list("abcd"))
    output_dir = str(tmp_path / "tokens")
    monkeypatch.setattr(corpus_pipeline, "session_builder", lambda _: spark.builder)
    monkeypatch.setattr(
        sys, "argv", ["", corpus_dir, output_dir, "--work-dir", str(tmp_path / "work")]
    )
    corpus_pipeline.main()
    monkeypatch.setattr(sys, "argv", ["", corpus_dir, output_dir])
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert stages_run == [0, 1, 2] and list(
        collect_by_id(spark.read.parquet(output_dir))
    ) == [3]
