"""Detect PII with rules and a gradient-boosted classifier, and redact it with placeholders.

Rule-based matches are always accepted. Additional candidates are scored by boosted trees on format
and context, and redacted if their calibrated probability exceeds the threshold for their kind.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.batches import (
    arrow_schema,
    arrow_struct_column,
    prepare_workers,
    to_record_batch,
)
from turnstile.llm.calibration import Calibration
from turnstile.llm.columns import with_struct_fields
from turnstile.llm.pii.boosting import BoostedTrees
from turnstile.llm.pii.candidates import (
    GENERATORS,
    PREFILTER_PATTERN,
    extract_features,
    generate_candidates,
)
from turnstile.llm.pii.examples import generate_synthetic_examples
from turnstile.llm.pii.rules import PII_KINDS, Span, find_rule_based_spans
from turnstile.llm.tables import read_table

MIN_PRECISION = 0.98
MAX_CANDIDATES = 100_000

_NUM_SYNTHETIC_EXAMPLES = 4000
_MIN_PROBABILITY = 0.5
_KIND_ORDER = {kind: rank for rank, kind in enumerate((*PII_KINDS, *GENERATORS))}

# (kind, feature vector, whether the candidate is PII)
LabelledCandidate = tuple[str, list[float], bool]


def _label_candidates(text: str, true_spans: list[Span]) -> Iterable[LabelledCandidate]:
    """Label candidates, skipping ambiguous ones that overlap a true span without matching it."""
    for span in generate_candidates(text):
        if span in true_spans or not any(
            s.start < span.end and span.start < s.end for s in true_spans
        ):
            yield span.kind, list(
                map(float, extract_features(text, span))
            ), span in true_spans


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold that achieves ``min_precision`` on held-out candidates."""
    order = np.argsort(-probs, kind="stable")[
        : np.count_nonzero(probs > _MIN_PROBABILITY)
    ]
    precision = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    valid_cutoffs = np.flatnonzero(precision >= min_precision)
    n_accepted = valid_cutoffs[-1] + 1 if len(valid_cutoffs) else 0
    return float(np.r_[probs[order], _MIN_PROBABILITY][n_accepted])


def _merge_spans(rule_spans: list[Span], model_spans: list[Span]) -> list[Span]:
    """Return all rule spans plus model spans not nested in another, sorted by kind and start."""
    merged, max_end = [], 0
    for span in sorted(
        rule_spans + model_spans, key=lambda s: (s.start, -s.end, _KIND_ORDER[s.kind])
    ):
        if span.kind in PII_KINDS or span.end > max_end:
            merged.append(span)
            max_end = max(max_end, span.end)
    return sorted(merged, key=lambda span: (_KIND_ORDER[span.kind], span.start))


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


@dataclass(frozen=True)
class PersonalDataModel:
    """A PII model of a few kilobytes: boosted trees, score calibration and per-kind thresholds.

    Rows are processed independently, including duplicates, with no shuffle. Null or empty text has
    no spans, long texts are not truncated, and an empty DataFrame gives an empty result.
    """

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        max_candidates: int = MAX_CANDIDATES,
        min_precision: float = MIN_PRECISION,
    ) -> "PersonalDataModel":
        """Train on rows with ``text`` and ground-truth ``spans`` of (kind, start, end).

        Training uses a sample of at most ``max_candidates`` candidates.
        """
        schema = "kind string, features array<double>, label boolean"
        batch_schema = arrow_schema(schema)

        def label_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterable[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                true_spans = [Span(**span) for span in row["spans"] or ()]
                if labelled := list(_label_candidates(row["text"] or "", true_spans)):
                    yield to_record_batch(labelled, batch_schema)

        prepare_workers(annotated.sparkSession)
        candidates = annotated.select("text", "spans").mapInArrow(label_batches, schema)
        sample = candidates.orderBy(F.xxhash64("features"), "label").limit(
            max_candidates
        )
        return cls._train(sample.collect(), min_precision)

    @classmethod
    @cache
    def default(cls) -> "PersonalDataModel":
        """Return the default model, trained deterministically on synthetic examples."""
        examples = generate_synthetic_examples(_NUM_SYNTHETIC_EXAMPLES, seed=0)
        candidates = [
            candidate
            for example in examples
            for candidate in _label_candidates(*example)
        ]
        return cls._train(candidates, MIN_PRECISION)

    @classmethod
    def _train(
        cls, candidates: list[LabelledCandidate], min_precision: float
    ) -> "PersonalDataModel":
        """Fit the trees on 75% of the candidates and calibrate on the held-out 25%."""
        if len({label for _, _, label in candidates}) < 2:
            raise ValueError("training needs both right and wrong candidates")
        kinds, features, labels = map(np.array, zip(*candidates))
        held_out = np.arange(len(features)) % 4 == 0
        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        margins = trees.margins(features[held_out])[:, None]
        kinds, labels = kinds[held_out], labels[held_out]
        calibration = Calibration.fit(margins, labels)
        probs = calibration.probability(margins)
        thresholds = {
            kind: _select_threshold(
                probs[kinds == kind], labels[kinds == kind], min_precision
            )
            for kind in GENERATORS
        }
        return cls(trees, calibration, thresholds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``spans``, the (kind, start, end) of each PII match in ``text``.

        Offsets are in code points and end-exclusive. Spans are sorted by kind and start, with
        rule-based kinds first. They may overlap, but model spans nested in another span are
        dropped.
        """

        def detect_batch(texts: pa.Array) -> list[list]:
            spans_by_row = self._search(texts)
            return [[spans_by_row.get(row, []) for row in range(len(texts))]]

        schema = "spans array<struct<kind string, start int, end int>>"
        return with_struct_fields(
            docs,
            arrow_struct_column(docs.sparkSession, F.col("text"), detect_batch, schema),
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace PII in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans become one placeholder. Null text and all other columns are unchanged.
        """

        def redact_batch(texts: pa.Array) -> list[list]:
            result = texts.to_pylist()
            for row, spans in self._search(texts).items():
                result[row] = _redact_spans(result[row], spans)
            return [result]

        redacted = arrow_struct_column(
            docs.sparkSession, F.col("text"), redact_batch, "text string"
        )
        return with_struct_fields(docs, redacted)

    def _search(self, texts: pa.Array) -> dict[int, list[Span]]:
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        text_by_row = dict(
            zip(matching_rows.to_pylist(), texts.take(matching_rows).to_pylist())
        )
        model_spans: dict[int, list[Span]] = {row: [] for row in text_by_row}
        if candidates := [
            (row, span)
            for row, text in text_by_row.items()
            for span in generate_candidates(text)
        ]:
            features = np.array(
                [extract_features(text_by_row[row], span) for row, span in candidates],
                float,
            )
            probs = self.calibration.probability(self.trees.margins(features)[:, None])
            for (row, span), prob in zip(candidates, probs):
                if prob > self.thresholds[span.kind]:
                    model_spans[row].append(span)
        return {
            row: _merge_spans(find_rule_based_spans(text), model_spans[row])
            for row, text in text_by_row.items()
        }


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans and per-rule match counts for each document in ``data_dir``."""
    docs_with_spans = PersonalDataModel.default().find(
        read_table(spark, data_dir, "documents")
    )
    return docs_with_spans.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )
