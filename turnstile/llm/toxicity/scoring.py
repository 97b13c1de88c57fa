"""Score text toxicity by comparing compression under two Zstandard dictionaries.

One dictionary is trained on toxic text and the other on non-toxic text. Each window of a text is
compressed with both, and the bytes saved by the toxic dictionary provide the features. Thresholds
and probability calibration are fitted on out-of-fold features.
"""

import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.batches import arrow_struct_column, to_list_array
from turnstile.llm.calibration import Calibration
from turnstile.llm.columns import temp_column_name, with_struct_fields
from turnstile.llm.tables import read_table
from turnstile.llm.toxicity.dictionaries import (
    SEGMENT_CODES,
    Dictionaries,
    savings_density,
)
from turnstile.llm.toxicity.training import (
    FOLDS,
    train_dictionaries,
    build_training_sample,
)
from turnstile.scratch import materialize

THRESHOLD = 0.3
MAX_ROWS_PER_CLASS = 10_000

# Candidates for the minimum bytes a window must save to count; calibration selects one.
_WINDOW_THRESHOLDS = (1, 2, 3, 4, 6)
# A segment is an outlier if its savings exceed this quantile of peak savings in non-toxic texts.
_NON_TOXIC_QUANTILE = 0.999


class Reading(NamedTuple):
    """Parameters that map compression features to a probability, fitted on labelled texts."""

    window_threshold: int
    stretch_threshold: float
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        window_threshold: int,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> "Reading":
        """Fit the segment threshold and calibration on the features for one window threshold."""
        segment_threshold = float(
            np.quantile(features[labels == 0, 1], _NON_TOXIC_QUANTILE)
        )
        scores = _compute_scores(features, segment_threshold)
        calibration = Calibration.fit(scores, labels, weights / weights.mean())
        return cls(window_threshold, segment_threshold, calibration)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.calibration.probability(
            _compute_scores(features, self.stretch_threshold)
        )


def _compute_scores(features: np.ndarray, segment_threshold: float) -> np.ndarray:
    """Compute the calibration inputs from overall and peak savings.

    Segment savings above the threshold are scored separately so a long text cannot dilute them.
    """
    overall, peak = features.T
    excess = savings_density(peak - segment_threshold, SEGMENT_CODES)
    return np.sqrt(np.column_stack([np.maximum(overall, excess), peak]))


def _compute_out_of_fold_evidence(
    sample: DataFrame, fold_dictionaries: list[Dictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the out-of-fold compression features and the label of each text."""
    shape = (len(_WINDOW_THRESHOLDS), 2)

    def compute_features(texts: pa.Array) -> list[pa.Array]:
        folds = np.array(
            [zlib.crc32(text.encode()) % FOLDS for text in texts.to_pylist()]
        )
        batch_features = np.empty((len(texts), *shape))
        for fold, dictionaries in enumerate(fold_dictionaries):
            in_fold = folds == fold
            batch_features[in_fold] = dictionaries.evidence(
                texts.filter(in_fold), _WINDOW_THRESHOLDS
            )
        return [
            to_list_array(
                batch_features.ravel(),
                batch_features[0].size * np.arange(len(texts) + 1),
            )
        ]

    features_col = arrow_struct_column(
        sample.sparkSession, F.col("text"), compute_features, "evidence array<double>"
    )
    table = (
        with_struct_fields(sample, features_col)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(table["evidence"]).to_numpy()
    return features.reshape(-1, *shape), table["toxic"].to_numpy()


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier built from two compression dictionaries and their calibration."""

    dictionaries: Dictionaries
    reading: Reading

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    ) -> "ToxicityModel":
        """Train a model on (doc_id, text) rows and (doc_id, toxic) labels.

        Each class is downsampled to at most ``max_rows_per_class`` labels and reweighted to its
        original proportion. Labels other than 0 and 1, labels without a document and texts without
        words are ignored. Labels are deduplicated, and conflicts resolve to toxic. If either class
        is missing, the model scores every text as 0.
        """
        labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
            "toxic IN (0, 1)"
        )
        labels = materialize(
            labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        sample = build_training_sample(docs, labels, max_rows_per_class)
        *fold_dictionaries, dictionaries = train_dictionaries(sample)
        features, sample_labels = _compute_out_of_fold_evidence(
            sample, fold_dictionaries
        )
        if len(set(sample_labels)) < 2:
            zero_calibration = Calibration(np.zeros(2), bias=-np.inf, loss=0.0)
            return cls(Dictionaries(b"", b""), Reading(1, 0.0, zero_calibration))

        class_counts = dict(labels.groupBy("toxic").count().collect())
        weights = np.array(
            [max(class_counts[label] / max_rows_per_class, 1) for label in (0, 1)]
        )[sample_labels]
        candidates = (
            Reading.fit(threshold, features[:, column], sample_labels, weights)
            for column, threshold in enumerate(_WINDOW_THRESHOLDS)
        )
        best = min(candidates, key=lambda candidate: candidate.calibration.loss)
        return cls(dictionaries, best)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``predicted`` (1 if score >= threshold, else 0).

        Scores depend only on the full ``text``, so duplicates score equally. Null or empty text is
        scored as having no compression savings. Existing columns with the output names are
        overwritten; all other columns and all rows are preserved. Empty input gives empty output.
        """
        scored = docs.withColumn("score", self._probability(docs.sparkSession))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        score_name = temp_column_name(docs)
        scored = docs.withColumn(score_name, self._probability(docs.sparkSession))
        return scored.where(F.col(score_name) < threshold).drop(score_name)

    def _probability(self, spark: SparkSession) -> Column:
        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            features = self.dictionaries.evidence(
                texts, (self.reading.window_threshold,)
            )
            return [self.reading.probability(features[:, 0])]

        return arrow_struct_column(spark, F.col("text"), score_batch, "score double")[
            "score"
        ]


def is_held_out() -> Column:
    """Return a predicate for the evaluation holdout, a hash-based 25% split on ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in a corpus directory, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document in a corpus directory and flag those in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = ToxicityModel.fit(docs, read_training_labels(spark, data_dir)).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
