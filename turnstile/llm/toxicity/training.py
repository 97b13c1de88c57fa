"""Train the toxic and non-toxic dictionaries on a labelled sample.

Only the dictionary contents are collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.batches import (
    lengths_to_offsets,
    arrow_struct_column,
    to_list_array,
    concat_ranges,
)
from turnstile.llm.columns import with_struct_fields
from turnstile.llm.tables import sample_labels
from turnstile.llm.toxicity.dictionaries import (
    DICTIONARY_CODES,
    Dictionaries,
    encode_words,
)
from turnstile.llm.words import shingle_sets
from turnstile.scratch import materialize
from turnstile.session import union_all

FOLDS = 5

_CLASSES = (0, 1)
# Number of smallest shingle hashes kept per text. Texts that share any are near-duplicates.
_NUM_DEDUP_HASHES = 3
# Thresholds for a discriminative code: its frequency ratio between the two classes, and its
# log-likelihood ratio against the hypothesis of equal frequencies.
_MIN_CONTRAST = 8
_MIN_SIGNIFICANCE = 6


def build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int
) -> DataFrame:
    """Sample (doc_id, text, toxic, fold) rows, keeping about one per near-duplicate cluster.

    Without deduplication, the words of one widely copied toxic text would seem typical of toxicity.
    """
    labels_by_class = (labels.where(F.col("toxic") == label) for label in _CLASSES)
    sampled_labels = union_all(
        sample_labels(df, max_rows_per_class) for df in labels_by_class
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = labelled.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in ("text", "toxic"))
    )

    def compute_min_hashes(batch: pa.Array) -> list[pa.Array]:
        shingles = shingle_sets(batch, shingle_words=3)
        counts = np.minimum(shingles.counts, _NUM_DEDUP_HASHES)
        return [
            to_list_array(
                shingles.values[concat_ranges(shingles.bounds[:-1], counts)],
                lengths_to_offsets(counts),
            )
        ]

    hashes_col = arrow_struct_column(
        docs.sparkSession, F.col("text"), compute_min_hashes, "marks array<long>"
    )
    hashed = materialize(with_struct_fields(texts, hashes_col))
    exploded = hashed.select("doc_id", "toxic", F.explode("marks").alias("mark"))
    min_ids = exploded.groupBy("mark", "toxic").agg(F.min("doc_id").alias("doc_id"))
    min_id_counts = min_ids.groupBy("doc_id").count()
    deduplicated = hashed.join(F.broadcast(min_id_counts), "doc_id").where(
        F.col("count") == F.size("marks")
    )
    return deduplicated.select(
        "doc_id", "text", "toxic", (F.crc32("text") % FOLDS).alias("fold")
    )


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count each code's documents per class (``holders``), excluding each ``left_out`` fold."""

    def get_distinct_codes(texts: pa.Array) -> list[pa.Array]:
        return [to_list_array(*encode_words(texts).distinct())]

    def count_excluding_fold(fold: int) -> Column:
        is_training = F.col("fold") != fold
        return F.array(
            *(F.count_if(is_training & (F.col("toxic") == label)) for label in _CLASSES)
        )

    codes_col = arrow_struct_column(
        sample.sparkSession, F.col("text"), get_distinct_codes, "codes array<long>"
    )
    exploded = with_struct_fields(sample, codes_col).select(
        "fold", "toxic", F.explode("codes").alias("code")
    )
    fold_counts = F.array(*map(count_excluding_fold, range(FOLDS + 1))).alias("by_fold")
    shared_codes = materialize(
        exploded.groupBy("code")
        .agg(F.count("*").alias("n"), fold_counts)
        .where("n > 1")
    )
    return shared_codes.select(
        "code", F.posexplode("by_fold").alias("left_out", "holders")
    )


def _select_discriminative_codes(counts: DataFrame) -> DataFrame:
    """Return (left_out, toxic, significance, code) for codes overrepresented in one class."""
    doc_freqs = F.col("holders")
    totals = F.col("totals")
    label = F.col("toxic")
    totals_expr = F.array(*(F.sum(doc_freqs[n]) for n in _CLASSES)).alias("totals")
    by_class = counts.join(
        F.broadcast(counts.groupBy("left_out").agg(totals_expr)), "left_out"
    )
    by_class = by_class.withColumn("toxic", F.explode(F.lit(list(_CLASSES))))

    class_freq = doc_freqs[label]
    other_freq = doc_freqs[1 - label]
    class_share = (totals[label] + 1) / (totals[0] + totals[1] + 2)
    significance = sum(
        F.when(
            observed > 0,
            observed * F.log(observed / ((class_freq + other_freq) * expected_share)),
        ).otherwise(0)
        for observed, expected_share in (
            (class_freq, class_share),
            (other_freq, 1 - class_share),
        )
    )
    is_overrepresented = class_freq / class_share > _MIN_CONTRAST * other_freq / (
        1 - class_share
    )
    return by_class.where(
        is_overrepresented & (significance >= _MIN_SIGNIFICANCE)
    ).select("left_out", "toxic", significance.alias("significance"), "code")


def train_dictionaries(
    sample: DataFrame, max_codes: int = DICTIONARY_CODES
) -> list[Dictionaries]:
    """Train one dictionary pair per held-out fold, followed by a pair on the full sample.

    Each dictionary keeps the top ``max_codes`` discriminative codes that occur in at least two
    texts. The most significant codes go last, where back-references are cheapest.
    """
    rank_window = Window.partitionBy("left_out", "toxic").orderBy(
        F.desc("significance"), "code"
    )
    ranked = _select_discriminative_codes(
        _count_document_frequencies(sample)
    ).withColumn("rank", F.row_number().over(rank_window))
    sorted_codes = F.sort_array(F.collect_list(F.struct("rank", "code")), asc=False)[
        "code"
    ]
    top_codes = (
        ranked.where(F.col("rank") <= max_codes)
        .groupBy("left_out", "toxic")
        .agg(sorted_codes)
    )
    contents = {
        (fold, label): np.array(codes, np.int64).tobytes()
        for fold, label, codes in top_codes.collect()
    }
    return [
        Dictionaries(
            toxic=contents.get((fold, 1), b""), ordinary=contents.get((fold, 0), b"")
        )
        for fold in range(FOLDS + 1)
    ]
