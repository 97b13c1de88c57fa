"""Test quality metrics against a Python reference, and the likelihood ratio on unseen documents."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    make_documents,
    physical_plan,
    prose,
    create_df,
    read_sample_column,
    with_extra_columns,
)
from turnstile.llm.quality import (
    QualityModel,
    classify_document_quality,
    sample_trusted_documents,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    text, word_re = text or "", re.compile("[^ \t-\r]+")
    words = word_re.findall(text)
    lines = [line for line in text.split("\n") if word_re.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    eight_gram = "a b c d e f g h"
    texts = [prose(rng, rng.randint(0, 150), vocabulary=3) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "x " * 100_000,
        "a\n \n \na\na \n#|<é>\n#|<é>",
    ]
    texts += [
        f"{eight_gram} i {' '.join(map(str, range(n)))} {eight_gram} i"
        for n in (41, 42)
    ]
    docs = with_extra_columns(
        make_documents(spark, texts), "n_words", "kept", "col", "a.b"
    )
    assessed_df = QualityModel.fit(make_documents(spark, []), docs).assess(docs)
    for doc_id, row in collect_by_id(assessed_df).items():
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            texts[doc_id]
        )
        assert (row.log_ratio, row.kept, row["a.b"]) == (
            0,
            not row.base_failed,
            "extra",
        )


def test_rejects_unseen_junk_and_keeps_unseen_prose_at_any_length(spark):
    rng = random.Random(1)

    def make_junk_text(num_words):
        return prose(rng, num_words).upper().replace(" ", "!! ")

    trusted = [prose(rng, 200) for _ in range(300)]
    unseen = [
        prose(rng, 40),
        prose(rng, 4000),
        make_junk_text(40),
        make_junk_text(4000),
    ]
    raw_df = make_documents(
        spark, unseen + trusted + [make_junk_text(200) for _ in range(100)]
    )
    model = QualityModel.fit(make_documents(spark, trusted), raw_df, buckets=2048)
    assessed_df = model.assess(make_documents(spark, unseen)).orderBy("doc_id")
    assert [row.kept for row in assessed_df.collect()] == [True, True, False, False]


def test_score_is_a_mean_and_threshold_is_inclusive(spark):
    docs = make_documents(spark, [" ".join(map(str, range(30)))])
    row = QualityModel([-0.25] * 4).assess(docs, min_log_ratio=-0.25).first()
    assert (row.log_ratio, row.kept) == (pytest.approx(-0.25), True)


@pytest.mark.parametrize("bound, taken", [(2, 2), (3, 3), (None, 3)])
def test_trusted_sample_ignores_duplicate_and_null_labels(spark, bound, taken):
    labels = [(0, 1), (1, 1), (2, 1), (None, 1), (3, 0), (4, None)] * 5
    trusted_df = sample_trusted_documents(
        make_documents(spark, list("abcdef")),
        create_df(spark, "doc_id long, quality int", labels),
        bound,
    )
    assert len(rows_by_id := collect_by_id(trusted_df)) == taken and set(
        rows_by_id
    ) <= {0, 1, 2}


def test_empty_corpus_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert QualityModel.fit(empty_df, empty_df).assess(empty_df).collect() == []


def test_sample_corpus(spark, samples):
    data_dir = samples / "sf0.01"
    result = classify_document_quality(spark, str(data_dir))
    assert_no_python_udfs(result)
    assert "Exchange" not in physical_plan(result) and "from_json" not in physical_plan(
        result
    )
    rows_by_id = collect_by_id(result)
    for doc_id, text in read_sample_column(
        data_dir, "documents", "doc_id", "text"
    ).items():
        assert tuple(
            rows_by_id[doc_id][name] for name in METRIC_COLUMNS
        ) == reference_metrics(text)
    labels = read_sample_column(data_dir, "labels", "doc_id", "quality")
    assert sum(
        rows_by_id[doc_id].kept == label for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)
