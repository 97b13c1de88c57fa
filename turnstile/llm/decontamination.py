"""Detect benchmark passages in training documents using winnowing.

In each window of words, only the k-gram with the minimum hash is kept as a fingerprint. Two texts
that share a window select the same k-gram, so joining on fingerprints finds every shared window.
Each fingerprint stores its surrounding words. A match is extended over this context in both
directions and counts if it covers a full window. See Schleimer et al., "Winnowing", SIGMOD 2003.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.batches import (
    arrow_struct_column,
    to_list_array,
    concat_ranges,
    run_offsets,
)
from turnstile.llm.columns import let, temp_column_name
from turnstile.llm.tables import read_table
from turnstile.llm.words import NOT_ALPHANUMERIC, Hashes, hash_ngrams, hash_words
from turnstile.operators.joins import lookup
from turnstile.scratch import materialize

WINDOW_WORDS = 10

# Caps the broadcast Bloom filter at 16 MB. A benchmark that saturates it only lets more false
# positives through to the join.
_MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_FINGERPRINT = 1024
# Documents and items use different padding values so that no match extends past a text boundary.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 1
_FINGERPRINTS_SCHEMA = (
    "marks array<struct<width long, fingerprint long, position long, "
    "before array<long>, onward array<long>>>"
)


class _Sieve(NamedTuple):
    """Single-hash Bloom filter of benchmark fingerprints, applied before the shuffle."""

    words: np.ndarray

    @classmethod
    def of(cls, fingerprints: DataFrame, count: int) -> "_Sieve":
        n_bits = min(
            _FILTER_BITS_PER_FINGERPRINT << count.bit_length(), _MAX_FILTER_BITS
        )
        indices = fingerprints.select(
            F.col("fingerprint").bitwiseAND(n_bits - 1).alias("place")
        )
        mask = F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("mask")
        word_masks = (
            indices.groupBy(F.shiftright("place", 6).alias("word")).agg(mask).toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
        return cls(words)

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        indices = fingerprints & (64 * len(self.words) - 1)
        return (self.words[indices >> 6] >> (indices & 63)) & 1 == 1


def kgram_size(width: int) -> int:
    """Choose k for a window width so that k-grams are rare and fingerprints stay sparse."""
    return width // 2 + 1


def winnow(hashes: np.ndarray, window_starts: np.ndarray, choices: int) -> np.ndarray:
    """Return the distinct positions of each window's leftmost minimum hash.

    ``choices`` is the number of hashes per window.
    """
    offset_mask = np.uint64((1 << choices.bit_length()) - 1)
    ranks = hashes & ~offset_mask
    n_windows = max(len(hashes) - choices + 1, 0)
    minima = ranks[:n_windows].copy()
    for offset in range(1, choices):
        np.minimum(
            minima, ranks[offset : offset + n_windows] | np.uint64(offset), out=minima
        )
    positions = window_starts + (minima[window_starts] & offset_mask).view(np.int64)
    return positions[run_offsets(positions)[:-1]]


def _compute_fingerprints(
    words: Hashes,
    width: int,
    n_windows: np.ndarray,
    pad_value: int,
    bloom_filter: _Sieve | None,
) -> tuple[np.ndarray, pa.StructArray]:
    """Fingerprint each text's first ``n_windows`` windows of the given width.

    Returns the text index of each fingerprint and the fingerprint structs.
    """
    margin = width - kgram_size(width)
    padded, starts = words.spaced(margin, pad_value)
    hashes = hash_ngrams(padded, kgram_size(width))
    positions = winnow(hashes, concat_ranges(starts, n_windows), margin + 1)
    if bloom_filter:
        positions = positions[bloom_filter.passes(hashes[positions].view(np.int64))]
    text_indices = np.searchsorted(starts, positions, "right") - 1

    def get_context(offsets: np.ndarray) -> pa.Array:
        context = padded[positions[:, None] + offsets].ravel()
        return to_list_array(context, len(offsets) * np.arange(len(positions) + 1))

    fields = {
        "width": np.full(len(positions), width),
        "fingerprint": hashes[positions].view(np.int64),
        "position": positions - starts[text_indices],
        "before": get_context(-1 - np.arange(margin)),
        "onward": get_context(np.arange(width)),
    }
    return text_indices, pa.record_batch(fields).to_struct_array()


def _group_by_text(
    results: Iterator[tuple[np.ndarray, pa.StructArray]], n_texts: int
) -> pa.Array:
    text_indices, fingerprints = zip(*results)
    text_indices = np.concatenate(text_indices)
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(n_texts + 1))
    return to_list_array(pa.concat_arrays(fingerprints).take(order), offsets)


def _fingerprint_items(items: DataFrame, window_words: int) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[pa.Array]:
        words = hash_words(texts, NOT_ALPHANUMERIC)
        widths = np.clip(words.counts, 1, window_words)
        n_windows = words.counts - widths + 1
        results = (
            _compute_fingerprints(
                words, width, n_windows * (widths == width), _ITEM_EDGE, None
            )
            for width in np.unique(widths).tolist()
        )
        return [_group_by_text(results, len(texts))]

    fingerprints = arrow_struct_column(
        items.sparkSession, F.col("text"), fingerprint_batch, _FINGERPRINTS_SCHEMA
    )["marks"].alias("marks")
    exploded = (
        items.select("item_id", fingerprints)
        .select("item_id", F.inline("marks"))
        .drop("position")
    )
    return exploded.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    ).distinct()


def _fingerprint_documents(docs: DataFrame, item_fingerprints: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    # Collects one row per item length shorter than a window, plus one for all other items.
    width_counts = dict(item_fingerprints.groupBy("width").count().collect())
    bloom_filter = spark.sparkContext.broadcast(
        _Sieve.of(item_fingerprints, sum(width_counts.values()))
    )

    def fingerprint_batch(texts: pa.Array) -> list:
        words = hash_words(texts, NOT_ALPHANUMERIC)

        def fingerprint_windows(width: int) -> tuple[np.ndarray, pa.StructArray]:
            n_windows = np.maximum(words.counts - width + 1, 0)
            return _compute_fingerprints(
                words, width, n_windows, _DOCUMENT_EDGE, bloom_filter.value
            )

        return [
            words.counts,
            _group_by_text(
                map(fingerprint_windows, width_counts or [WINDOW_WORDS]), len(texts)
            ),
        ]

    result_col = arrow_struct_column(
        spark, F.col("text"), fingerprint_batch, f"n_words long, {_FINGERPRINTS_SCHEMA}"
    ).alias("marked")
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), result_col
    ).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "marked.*"
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = F.zip_with(left_col, right_col, lambda x, y: x == y)
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _positions_to_spans(positions: Column) -> Column:
    def is_boundary(step: int):
        return lambda position, i: ~F.get(positions, i + step).eqNullSafe(
            position + step
        )

    starts = F.filter(positions, is_boundary(-1))
    ends = F.filter(positions, is_boundary(1))
    return F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find the words of each (doc_id, text) row in a window shared with an (item_id, text) row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, and are
    compared by 64-bit hash. An item shorter than a window is treated as a single window. The result
    has doc_id, ``text_hash``, ``n_words``, ``n_hit``, the matched ``spans`` as word positions (end
    exclusive), and the sorted, distinct ``item_ids``.

    Null or empty texts have no words, and long texts are not truncated. Duplicate documents each
    get a row, while duplicate items count once. Items with a null id still match but are omitted
    from ``item_ids``. If ``items`` is empty, nothing matches. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("a window must have a word")
    item_fingerprints = materialize(_fingerprint_items(items, window_words))
    # Materializing also keeps the generated row ids stable across task retries.
    fingerprinted_docs = materialize(_fingerprint_documents(docs, item_fingerprints))

    doc_fingerprints = fingerprinted_docs.select("row", F.inline("marks"))
    candidates = lookup(
        doc_fingerprints, item_fingerprints, ["width", "fingerprint"], "inner"
    )
    start = F.col("position") - _common_prefix_length("before", "item_before")
    end = F.col("position") + _common_prefix_length("onward", "item_onward")
    covered_positions = F.array_distinct(
        F.flatten(F.collect_set(F.sequence(start, end - 1)))
    )
    hits = (
        candidates.where(end - start >= F.col("width"))
        .groupBy("row")
        .agg(
            F.sort_array(covered_positions).alias("words"),
            F.sort_array(F.collect_set("item_id")).alias("ids"),
        )
    )
    hit_positions = F.coalesce("words", F.array())
    return lookup(fingerprinted_docs.drop("marks"), hits, "row").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        let(hit_positions, _positions_to_spans).alias("spans"),
        F.coalesce("ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    key_col = temp_column_name(docs)
    contaminated = find_contamination(docs, items, window_words).where("n_hit > 0")
    contaminated_keys = materialize(
        contaminated.select(F.struct("doc_id", "text_hash").alias(key_col)).distinct()
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return lookup(docs, contaminated_keys, join_key == F.col(key_col), "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark items in a corpus directory."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
