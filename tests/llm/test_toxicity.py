"""Test toxicity scoring on held-out documents. The offensive words here are made up."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    create_df,
    read_sample_column,
    with_extra_columns,
)
from tests.support import row_multiset
from turnstile.llm.toxicity.dictionaries import Dictionaries, encode_words
from turnstile.llm.toxicity.scoring import (
    ToxicityModel,
    is_held_out,
    toxicity_scores,
    read_training_labels,
)
from turnstile.llm.toxicity.training import train_dictionaries

INSULTS = ["grobnik", "snarf", "zug", "blorpish"]
LABELS_SCHEMA = "doc_id long, toxic int"
SAMPLE_SCHEMA = "text string, toxic int, fold int"


def insulting(chance, words):
    tokens = prose(chance, words).split() + chance.choices(INSULTS, k=words // 40 + 2)
    chance.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (insulting if n % 5 == 0 else prose)(rng, rng.randint(10, 300))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(410)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    docs = with_extra_columns(
        make_documents(spark, texts + EDGE_CASE_TEXTS), "toxic", "marks"
    )
    return ToxicityModel.fit(
        docs, create_df(spark, LABELS_SCHEMA, labels), max_rows_per_class=200
    )


def encode_text(text):
    return encode_words(pa.array([text])).values.tobytes()


def test_dictionaries_put_most_discriminative_out_of_fold_words_last(spark):
    rows = (
        [("the zug", 1, 1)] * 30 + [("the ick", 1, 0)] * 20 + [("the bah", 1, 1)] * 15
    )
    rows += [("the rose", 0, 2)] * 65
    first_fold, *_, all_folds = train_dictionaries(
        create_df(spark, SAMPLE_SCHEMA, rows), max_codes=2
    )
    assert all_folds == Dictionaries(
        toxic=encode_text("ick zug"), ordinary=encode_text("rose")
    )
    assert first_fold == Dictionaries(
        toxic=encode_text("bah zug"), ordinary=encode_text("rose")
    )


def test_learns_rare_insult_among_many_frequent_words(spark):
    common_text = " ".join(f"{n:05x}" for n in range(270_000))
    rows = [(common_text, 0, 0)] * 5 + [("zug", 1, 0)] * 4
    assert train_dictionaries(create_df(spark, SAMPLE_SCHEMA, rows))[
        -1
    ].toxic == encode_text("zug")


def test_duplicate_labels_do_not_count_toward_sample_limit(spark):
    rng = random.Random(3)
    docs = make_documents(
        spark, [(insulting if n % 2 else prose)(rng, 60) for n in range(120)]
    )
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(120)] * 60)
    scored_df = ToxicityModel.fit(docs, labels_df, max_rows_per_class=60).score(docs)
    assert scored_df.where("predicted = doc_id % 2").count() >= 114


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    texts = [
        generate(rng, num_words)
        for num_words in (15, 100, 5000)
        for generate in (prose, insulting)
    ]
    scored_df = model.score(make_documents(spark, texts)).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [0, 1] * 3


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    text = prose(rng, 100_000)
    scored = collect_by_id(
        model.score(
            make_documents(spark, [text, f"{text} {' '.join(INSULTS * 9).upper()}"])
        )
    )
    assert (scored[0].predicted, scored[1].predicted) == (0, 1)


def test_edge_case_texts_are_non_toxic_and_columns_are_preserved(spark, model):
    docs = with_extra_columns(
        make_documents(spark, EDGE_CASE_TEXTS * 2), "score", "a.b"
    )
    assert all(0 <= row.score < 0.3 for row in model.score(docs).collect())
    assert row_multiset(model.drop_toxic(docs)) == row_multiset(docs)
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("texts", [[], ["only one class", None]])
def test_scores_zero_when_training_data_lacks_a_class(spark, texts):
    untrained_model = ToxicityModel.fit(
        make_documents(spark, texts), create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 0)])
    )
    assert untrained_model.score(make_documents(spark, ["any"])).collect() == [
        (0, "any", 0.0, 0)
    ]


def test_precision_and_recall_on_sample_corpus_holdout(spark, samples):
    data_dir = samples / "sf0.1"
    assert (
        read_training_labels(spark, str(data_dir))
        .agg(F.bool_or(is_held_out()))
        .first()[0]
        is False
    )
    scored = collect_by_id(toxicity_scores(spark, str(data_dir)))
    labels = read_sample_column(data_dir, "labels", "doc_id", "toxic")
    confusion_matrix = row_multiset(
        (toxic, scored[doc_id].predicted)
        for doc_id, toxic in labels.items()
        if scored[doc_id].held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
