"""Match passages against licence templates by the Dice coefficient of their word bigrams.

A text is split into *segments* at line breaks and sentence ends, and a passage is any contiguous
run of segments. Size bounds prune nearly all comparisons. To reach a coefficient of t, the smaller
set must be at least t / (2 - t) times the size of the larger, and a passage must contain that
fraction of a template's bigrams. So a text must contain one of a few prefilter keywords, only
templates that overlap it enough are candidates, and only passages within the length limit that
contain enough of a candidate's bigrams are scored.

The scan runs entirely in the JVM, row by row and without a shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.columns import (
    large_literal,
    hash_pairs,
    let,
    prefix_sums,
    text_or_empty,
    with_struct_fields,
    zip_with_offset,
)
from turnstile.llm.licenses.templates import TEMPLATES, LicenseTemplate
from turnstile.llm.tables import read_table
from turnstile.session import create_literal_df

MIN_DICE = 0.85
# Templates are embedded in the query plan. The full SPDX licence list fits within this limit.
MAX_TEMPLATE_CHARS = 8_000_000

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_SEGMENT_END_PATTERN = r"\n|[.!?]\s"
# One entry per template, with a match's minimum shared bigrams (least) and maximum words (most).
_CATALOGUE_TYPE = "array<struct<license string, terms string, bigrams array<long>, least int, most int>>"


def _normalised_words(text: Column) -> Column:
    """Tokenise, ignoring case, punctuation, comment markers, line breaks and licence/license."""
    normalised = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalised, F.lit(_WORD_PATTERN), 0)


def _resolve_overlaps(matches: Column) -> Column:
    """Drop matches that share a segment with a higher-weight match."""

    def expand_segments(match: Column, rank: Column) -> Column:
        segments = F.sequence(match["first"], match["stop"] - 1)
        return F.transform(
            segments,
            lambda segment: F.struct(segment.alias("piece"), rank.alias("rank")),
        )

    def get_suppressed_rank(entry: Column, next_entry: Column) -> Column:
        return F.when(entry["piece"] == next_entry["piece"], entry["rank"])

    def drop_suppressed(ranked: Column) -> Column:
        by_segment = F.sort_array(F.flatten(F.transform(ranked, expand_segments)))
        suppressed_ranks = zip_with_offset(by_segment, 1, get_suppressed_rank)
        ranks = F.array_except(
            F.transform(ranked, lambda _, rank: rank), suppressed_ranks
        )
        return F.transform(ranks, lambda rank: ranked[rank])

    return let(F.sort_array(matches), drop_suppressed)


def _match_template(
    min_dice: float, doc_bigrams: Column, word_offsets: Column, template: Column
) -> Column:
    """Find passages matching a template, given a text's bigrams and each segment's word offset."""

    def count_shared(start: Column, end: Column) -> Column:
        segment_bigrams = F.slice(doc_bigrams, start + 1, end - start)
        return F.size(
            F.filter(
                segment_bigrams,
                lambda bigram: F.array_contains(template["bigrams"], bigram),
            )
        )

    def score_passage(first: Column, stop: Column) -> Column:
        def build_match(bigrams: Column, overlap: Column) -> Column:
            dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
            metadata = {name: template[name] for name in ("license", "terms")}
            fields = {
                "weight": dice * overlap,
                **metadata,
                "dice": dice,
                "first": first,
                "stop": stop,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def score_bigrams(bigrams: Column) -> Column:
            overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
            return let(overlap, partial(build_match, bigrams))

        start = word_offsets[first]
        end = word_offsets[stop]
        return let(
            F.array_distinct(F.slice(doc_bigrams, start + 1, end - start - 1)),
            score_bigrams,
        )

    def find_best_match(cumulative_shared: Column, first: Column) -> Column:
        def is_candidate(stop: Column) -> Column:
            has_min_overlap = (
                cumulative_shared[stop] - cumulative_shared[first] >= template["least"]
            )
            within_max_length = (
                word_offsets[stop] - word_offsets[first] <= template["most"]
            )
            return has_min_overlap & (within_max_length | (stop == first + 1))

        stops = F.sequence(
            first + 1, F.least(first + template["most"], F.size(word_offsets) - 1)
        )
        scored = F.transform(
            F.filter(stops, is_candidate), lambda stop: score_passage(first, stop)
        )
        return F.array_max(F.filter(scored, lambda match: match["dice"] >= min_dice))

    def find_all_matches(cumulative_shared: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word_offsets) - 2)
        return F.array_compact(
            F.transform(starts, lambda first: find_best_match(cumulative_shared, first))
        )

    shared_counts = zip_with_offset(word_offsets, 1, count_shared)
    return _resolve_overlaps(let(prefix_sums(shared_counts), find_all_matches))


def _normalise_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[Row]:
    """Extract each template's words and bigrams with the same expressions used for passages."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    schema = "license string, terms string, text string"
    return (
        create_literal_df(spark, map(LicenseTemplate._asdict, templates), schema)
        .withColumn("words", _normalised_words(F.col("text")))
        .withColumn("bigrams", F.array_distinct(hash_pairs(F.col("words"))))
        .where("size(bigrams) > 0")
        .collect()
    )


def _prefilter_words(words: list[str], min_fraction: Fraction) -> set[str]:
    """Select keywords such that any match of a template must contain at least one.

    Greedily picks long words until less than ``min_fraction`` of the bigrams remain uncovered.
    """
    remaining, keywords = set(pairwise(words)), set()
    min_overlap = ceil(min_fraction * len(remaining))
    while len(remaining) >= min_overlap:
        word_counts = Counter(word for bigram in remaining for word in bigram)
        best_word = max(
            word_counts, key=lambda word: (word_counts[word] * len(word) ** 3, word)
        )
        keywords.add(best_word)
        remaining = {bigram for bigram in remaining if best_word not in bigram}
    return keywords


def _summarise_matches(matches: Column) -> Column:
    best_match = F.array_max(matches)
    licenses = F.coalesce(F.sort_array(F.array_distinct(matches["license"])), F.array())
    fields = (best_match[name].alias(name) for name in ("license", "terms", "dice"))
    return F.struct(*fields, licenses.alias("licenses"))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add columns for the licences detected in each row's ``text``.

    A passage matches a template if their Dice coefficient is at least ``min_dice``, however many
    lines or paragraphs it spans. A match's weight is its coefficient times the number of shared
    bigrams, and it is dropped if it overlaps a higher-weight match. ``licenses`` lists the sorted,
    distinct results. ``license``, ``terms`` and ``dice`` come from the highest-weight match, so a
    full licence text takes precedence over an "All rights reserved" line above it. Ties go to the
    identifier that sorts last.

    Texts with no match, including null or empty ones, get an empty ``licenses`` array and nulls in
    the other three columns. Long texts are not truncated. Output columns replace existing columns
    of the same name. All other columns and all rows, including duplicates, are preserved, and empty
    input gives empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must lie in (0, 1]")
    threshold = Fraction(min_dice).limit_denominator(10_000)
    min_fraction = threshold / (2 - threshold)
    template_rows = _normalise_templates(docs.sparkSession, templates)
    keywords = sorted(
        {
            word
            for row in template_rows
            for word in _prefilter_words(row.words, min_fraction)
        }
    )
    catalogue_entries = [
        {
            "license": row.license,
            "terms": row.terms,
            "bigrams": row.bigrams,
            "least": ceil(len(row.bigrams) * min_fraction),
            "most": (len(row.words) - 1) // min_fraction + 1,
        }
        for row in template_rows
    ]
    catalogue = large_literal(catalogue_entries, _CATALOGUE_TYPE)
    all_bigrams = large_literal(
        sorted({bigram for row in template_rows for bigram in row.bigrams}),
        "array<long>",
    )

    def find_candidates(shared_bigrams: Column) -> Column:
        return F.filter(
            catalogue,
            lambda t: F.size(F.array_intersect(t["bigrams"], shared_bigrams))
            >= t["least"],
        )

    def match_candidates(doc_bigrams: Column, word_offsets: Column) -> Column:
        candidates = let(F.array_intersect(doc_bigrams, all_bigrams), find_candidates)
        return F.flatten(
            F.transform(
                candidates,
                lambda t: _match_template(min_dice, doc_bigrams, word_offsets, t),
            )
        )

    def match_segments(segments: Column) -> Column:
        word_offsets = prefix_sums(F.transform(segments, lambda words: F.size(words)))
        doc_bigrams = hash_pairs(F.flatten(segments))
        return _resolve_overlaps(
            let(
                doc_bigrams,
                lambda bigrams: let(word_offsets, partial(match_candidates, bigrams)),
            )
        )

    text = text_or_empty("text")
    has_keyword = F.arrays_overlap(
        _normalised_words(text), large_literal(keywords, "array<string>")
    )
    all_segments = F.transform(F.split(text, _SEGMENT_END_PATTERN), _normalised_words)
    segments = F.filter(all_segments, lambda words: F.size(words) > 0)
    return with_struct_fields(
        docs,
        let(F.when(has_keyword, let(segments, match_segments)), _summarise_matches),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document of a corpus directory."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "terms", "dice", "licenses")
