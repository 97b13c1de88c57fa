"""Test PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import re
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    create_df,
    read_sample_column,
    with_extra_columns,
)
from turnstile.llm.pii.boosting import BoostedTrees
from turnstile.llm.pii.detect import PersonalDataModel, detect_pii_spans
from turnstile.llm.pii.examples import generate_synthetic_examples
from turnstile.llm.pii.rules import find_rule_based_spans


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    luhn_sum = sum(
        n if i % 2 == 0 else 2 * n - 9 * (n > 4)
        for i, n in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a@.-+ (0é🙂\n",
    "b.c",
    "@b.c",
    "25",
    "256",
    "1.2.",
    "4111111111111111",
    "+1 555 0100",
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1000)
def test_linear_time_rules_match_reference_regexes(text):
    assert find_rule_based_spans(text) == reference_spans(text)


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    model = BoostedTrees.fit(features[:2000], labels[:2000])
    assert np.mean((model.margins(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_accuracy_on_unseen_sentences(spark):
    texts, expected_spans = zip(*generate_synthetic_examples(1500, seed=1))
    actual = collect_by_id(
        PersonalDataModel.default().find(make_documents(spark, list(texts)))
    )
    eval_ids = [
        doc_id for doc_id, text in enumerate(texts) if not find_rule_based_spans(text)
    ]
    assert sum(
        actual[doc_id].spans == expected_spans[doc_id] for doc_id in eval_ids
    ) >= 0.97 * len(eval_ids)


def test_redaction_depends_on_context(spark):
    expected_redactions = {
        "é🙂 jo@mail.example.com, 10.0.0.1": "é🙂 [EMAIL], [IP]",
        "ring +1 (212) 555-0147 now": "ring [PHONE] now",
        "Please call 212-555-0147.": "Please call [LOCAL_PHONE].",
        "paid by 4111 1111 1111 1111 12 28": "paid by [CARD_NUMBER] 12 28",
        "+1 (212) 555-0147 4111111111111111 10.0.0.1": "+1 [LOCAL_PHONE] [CARD_NUMBER] [IP]",
        "use password=9f2c41d07be35a68c1 there": "use password=[SECRET] there",
        "mail jo [at] example [dot] org": "mail [SPELLED_EMAIL]",
    }
    non_pii_texts = [
        "see order 212-555-0147",
        "commit 9f2c41d07be35a68c19f2c41d07be35a68c1aa07",
        "on 2024-05-17 at 10:30:00",
    ]
    non_pii_texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "7" * 200_000,
        "a" * 200_000 + "@",
        "1." * 2 + "1 " * 50_000,
    ]
    docs = with_extra_columns(
        make_documents(spark, [*expected_redactions, *non_pii_texts]), "spans", "a.b"
    )
    redacted_df = PersonalDataModel.default().redact(docs).orderBy("doc_id")
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]
    assert PersonalDataModel.default().find(make_documents(spark, [])).collect() == []


def test_model_learns_only_annotated_pii_types(spark):
    secret_examples = [
        (text, [span._asdict() for span in spans if span.kind == "secret"])
        for text, spans in generate_synthetic_examples(1500, seed=2)
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    model = PersonalDataModel.fit(
        create_df(spark, schema, [*secret_examples, (None, None)])
    )
    redacted_df = model.redact(
        make_documents(spark, ["call 212-555-0147, pwd: 9f2c41d07be35a68c1"])
    )
    assert redacted_df.first().text == "call 212-555-0147, pwd: [SECRET]"


def test_sample_corpus(spark, samples):
    actual = collect_by_id(detect_pii_spans(spark, str(samples / "sf0.01")))
    for doc_id, text in read_sample_column(
        samples / "sf0.01", "documents", "doc_id", "text"
    ).items():
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert actual[doc_id][:6] == (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert actual[doc_id].spans.startswith(serialized_spans)
        assert re.search("[0-9@]", text) or not actual[doc_id].spans
