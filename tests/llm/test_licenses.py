"""Test license detection against a brute-force comparison of every passage with every template."""

import random
import textwrap
from itertools import combinations, pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    make_documents,
    apply_random_edits,
    physical_plan,
    prose,
    read_sample_column,
    with_extra_columns,
)
from turnstile.llm.licenses.scan import document_licenses, scan_licenses
from turnstile.llm.licenses.templates import TEMPLATES, LicenseTemplate


def dice(left, right):
    left_bigrams = set(pairwise(left.split()))
    right_bigrams = set(pairwise(right.split()))
    return (
        2 * len(left_bigrams & right_bigrams) / (len(left_bigrams) + len(right_bigrams))
    )


@pytest.mark.parametrize("min_dice", [0.6, 0.85])
def test_pruning_bounds_cause_no_false_negatives(spark, min_dice):
    rng = random.Random(0)
    templates = [
        LicenseTemplate(f"L{n}", "made up", prose(rng, n))
        for n in (2, 3, 5, 8, 20, 21, 60)
    ]
    texts = [
        apply_random_edits(rng, rng.choice(templates).text, rng.randint(0, 8))
        for _ in range(400)
    ]
    actual = collect_by_id(
        scan_licenses(make_documents(spark, texts), templates, min_dice)
    )
    for doc_id, text in enumerate(texts):
        best_match = max(
            (dice(text, template.text), template.license) for template in templates
        )
        assert (actual[doc_id].dice, actual[doc_id].license) == (
            best_match if best_match[0] >= min_dice else (None, None)
        )


def test_selects_line_range_with_highest_weighted_score(spark):
    rng = random.Random(2)
    templates = [
        LicenseTemplate(f"L{n}", "made up", prose(rng, n)) for n in (6, 20, 45)
    ]

    def make_multiline_text():
        license_text = apply_random_edits(
            rng, rng.choice(templates).text, rng.randint(0, 4)
        )
        words = f"{prose(rng, 15)} {license_text} {prose(rng, 15)}".split()
        return "".join(word + rng.choice("  \n") for word in words)

    def find_matches(lines):
        for start, stop in combinations(range(len(lines) + 1), 2):
            passage = " ".join(lines[start:stop])
            for license, _, text in templates:
                if (coefficient := dice(passage, text)) >= 0.85:
                    shared_bigrams = set(pairwise(passage.split())) & set(
                        pairwise(text.split())
                    )
                    yield coefficient * len(shared_bigrams), license, coefficient

    texts = [make_multiline_text() for _ in range(150)]
    expected = [
        max(find_matches(text.split("\n")), default=(0, None, None))[1:]
        for text in texts
    ]
    result_df = scan_licenses(make_documents(spark, texts), templates).orderBy("doc_id")
    assert result_df.select("license", "dice").collect() == expected
    assert {license for license, _ in expected} == {None, "L6", "L20", "L45"}


def test_detects_multi_paragraph_inline_and_repeated_licenses(spark):
    filler = prose(random.Random(3), 500)
    mit_words = TEMPLATES[0].text.split()
    texts = [
        "\n\n".join([filler, *mit_words, filler]),
        " ".join([f"{filler}.", *mit_words, filler]),
        "Released under the MIT License.\n" * 20_000,
    ]
    result_df = scan_licenses(make_documents(spark, texts)).select("licenses", "dice")
    assert result_df.collect() == [(["MIT"], 1.0)] * len(texts)


def test_detects_every_template_in_source_comments(spark):
    def format_as_comment(text):
        return textwrap.indent(textwrap.fill(text.upper(), 50), "# ")

    texts = [
        f"# Copyright Nobody\n#\n{format_as_comment(template.text)}\n\n{'run(it) ' * 300}"
        for template in TEMPLATES
    ]
    result_df = scan_licenses(make_documents(spark, texts)).orderBy("doc_id")
    assert result_df.select("license", "terms", "dice").collect() == [
        (*t[:2], 1.0) for t in TEMPLATES
    ]
    assert result_df.where("size(licenses) > 1").isEmpty()


def test_detects_multiple_licenses_and_license_at_end_of_long_text(spark):
    filler = prose(random.Random(1), 50_000)
    bsd = next(t.text for t in TEMPLATES if t.license == "BSD-3-Clause").replace(
        " 2. ", "\n\n2. "
    )
    texts = [
        f"All rights reserved.\n\n{bsd}\n\n{filler}",
        f"{filler}. Released under the MIT licence",
    ]
    actual = collect_by_id(scan_licenses(make_documents(spark, texts)))
    assert (actual[0].license, actual[1].licenses) == ("BSD-3-Clause", ["MIT"])
    assert actual[0].licenses == ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"]


def test_distinguishes_gpl_only_from_gpl_or_later(spark):
    header = """This package is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; """
    suffixes = [
        "version 3 of the License.",
        "either version 2, or (at your option) any later version.",
    ]
    actual = collect_by_id(
        scan_licenses(make_documents(spark, [header + suffix for suffix in suffixes]))
    )
    assert (actual[0].licenses, actual[1].licenses) == (
        ["GPL-3.0-only"],
        ["GPL-2.0-or-later"],
    )


def test_edge_case_texts_and_incidental_mentions_match_no_license(spark):
    texts = [*EDGE_CASE_TEXTS, *["She holds a license from MIT."] * 2]
    result_df = scan_licenses(
        with_extra_columns(make_documents(spark, texts), "license", "a.b")
    )
    assert [row[2:] for row in result_df.collect()] == [
        (None, "extra", None, None, [])
    ] * len(texts)
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_sample_corpus(spark, samples):
    result_df = document_licenses(spark, str(samples / "sf0.01"))
    assert_no_python_udfs(result_df)
    assert "Exchange" not in physical_plan(result_df)
    actual = collect_by_id(result_df)
    license_by_text = {template.text: template.license for template in TEMPLATES}
    for doc_id, text in read_sample_column(
        samples / "sf0.01", "documents", "doc_id", "text"
    ).items():
        assert actual[doc_id].licenses == sorted(
            {
                license_by_text[line]
                for line in text.split("\n")
                if line in license_by_text
            }
        )
    assert any(row.license for row in actual.values())
