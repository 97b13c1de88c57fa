"""Filter documents by heuristic quality rules and similarity to a trusted corpus.

Unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated from
trusted text and another from the full raw corpus. A document's score is its log-likelihood ratio
under the two, divided by its number of n-grams. See Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023. All text processing runs in the JVM.
"""

from dataclasses import dataclass
from functools import partial
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.columns import (
    large_literal,
    hash_pairs,
    let,
    text_or_empty,
    with_struct_fields,
    zip_with_offset,
)
from turnstile.llm.tables import read_table, sample_labels
from turnstile.operators.joins import lookup

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Keep a document unless its average n-gram is about 10% less likely under the trusted model.
MIN_LOG_RATIO = -0.1
BUCKETS = 1 << 15
MAX_TRUSTED_DOCUMENTS = 20_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 8
# Average pseudo-count per bucket for smoothing the trusted counts towards the raw distribution.
_PRIOR_PER_BUCKET = 8


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _bucket(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, F.lit(buckets)).cast("int")


def _bucket_counts(docs: DataFrame, buckets: int) -> list[int]:
    hashes = _word_hashes(_tokenize(text_or_empty("text")))
    ngrams = docs.select(
        F.explode(
            let(hashes, lambda unigrams: F.concat(unigrams, hash_pairs(unigrams)))
        )
    )
    counts = dict(ngrams.groupBy(_bucket(F.col("col"), buckets)).count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda array: F.size(array) - F.size(F.array_distinct(array)))


def _count_repeated_words(bigrams: Column) -> Column:
    """Count the words covered by duplicate 8-grams, given the text's bigram hashes."""

    def with_position(ngram: Column, start: Column) -> Column:
        return F.struct(ngram.alias("hash"), start.alias("start"))

    def get_duplicate_starts(left: Column, right: Column) -> Column:
        return F.when(
            left["hash"] == right["hash"], F.array(left["start"], right["start"])
        )

    def count_covered_words(ngrams: Column) -> Column:
        duplicate_pairs = zip_with_offset(
            F.sort_array(F.transform(ngrams, with_position)), 1, get_duplicate_starts
        )
        starts = F.sort_array(F.flatten(F.array_compact(duplicate_pairs)))
        increments = zip_with_offset(
            starts, 1, lambda a, b: F.least(b - a, F.lit(_REPEAT_NGRAM_SIZE))
        )
        total = F.aggregate(
            increments, F.lit(_REPEAT_NGRAM_SIZE), lambda acc, x: acc + x
        )
        return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(total)

    return let(hash_pairs(hash_pairs(bigrams, 2), 4), count_covered_words)


@dataclass(frozen=True)
class QualityModel:
    """A hashed n-gram model holding each bucket's trusted-to-raw log-probability ratio."""

    log_ratios: list[float]

    @classmethod
    def fit(
        cls, trusted: DataFrame, raw: DataFrame, buckets: int = BUCKETS
    ) -> "QualityModel":
        """Fit on all n-grams in both DataFrames' ``text``. Only bucket counts are collected.

        With no trusted text, the two distributions are identical and only the heuristics apply.
        """
        trusted_counts = _bucket_counts(trusted, buckets)
        raw_counts = _bucket_counts(raw, buckets)
        raw_total = sum(raw_counts) + buckets
        prior = _PRIOR_PER_BUCKET * buckets
        trusted_total = sum(trusted_counts) + prior
        ratios = (
            (trusted_count * raw_total / (raw_count + 1) + prior) / trusted_total
            for trusted_count, raw_count in zip(trusted_counts, raw_counts)
        )
        return cls([round(log(ratio), 3) for ratio in ratios])

    def assess(
        self, docs: DataFrame, min_log_ratio: float = MIN_LOG_RATIO
    ) -> DataFrame:
        """Add quality metrics for ``text`` and a ``kept`` flag to each row, without a shuffle.

        - ``n_words`` and ``word_chars``: tokens split on ASCII whitespace, and their code points
        - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line
        - ``n_repeat_words``: words covered by 8-grams that occur more than once
        - ``base_failed``: the text has under 20 words, or over 30% are in duplicate 8-grams
        - ``log_ratio``: the mean log-likelihood ratio per n-gram; a row is kept if this is at least
          ``min_log_ratio`` and ``base_failed`` is false

        Null or empty text scores 0 on every metric and fails. Long texts are not truncated, and
        identical texts get identical results. Existing columns with these names are overwritten;
        all other columns and all rows are preserved, and an empty DataFrame gives an empty result.
        """
        n_words = F.col("n_words")
        n_repeated = F.col("n_repeat_words")
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        flags = {
            "base_failed": failed,
            "kept": ~failed & (F.col("log_ratio") >= min_log_ratio),
        }
        return with_struct_fields(
            docs, self._measures(text_or_empty("text"))
        ).withColumns(flags)

    def _measures(self, text: Column) -> Column:
        """Return a struct of all metrics, tokenizing and hashing the text only once."""
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

        def build_metrics(words: Column, hashes: Column, bigrams: Column) -> Column:
            counts = {
                "n_words": F.size(words),
                "word_chars": F.length(F.concat_ws("", words)),
                "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
                "n_dup_lines": _count_duplicates(lines),
                "n_repeat_words": _count_repeated_words(bigrams),
            }
            log_ratio = let(F.concat(hashes, bigrams), self._mean_log_ratio).alias(
                "log_ratio"
            )
            return F.struct(
                *(n.cast("long").alias(name) for name, n in counts.items()), log_ratio
            )

        def bind_bigrams(words: Column, hashes: Column) -> Column:
            return let(hash_pairs(hashes), partial(build_metrics, words, hashes))

        return let(
            _tokenize(text),
            lambda words: let(_word_hashes(words), partial(bind_bigrams, words)),
        )

    def _mean_log_ratio(self, ngrams: Column) -> Column:
        log_ratios = large_literal(self.log_ratios, "array<double>")
        buckets = len(self.log_ratios)
        total = F.aggregate(
            ngrams,
            F.lit(0.0),
            lambda acc, ngram: acc + log_ratios[_bucket(ngram, buckets)],
        )
        return total / F.greatest(F.size(ngrams), F.lit(1))


def sample_trusted_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int | None = MAX_TRUSTED_DOCUMENTS,
) -> DataFrame:
    """Return documents labelled with ``quality`` 1. Labels are deduplicated by doc_id.

    Up to ``max_documents`` ids are sampled and broadcast to avoid shuffling the text. With None,
    all ids are used, and Spark falls back to a shuffle join if there are too many to broadcast.
    """
    trusted_ids = labels.where("quality = 1").select("doc_id").dropna().distinct()
    if max_documents is None:
        return lookup(docs, trusted_ids, "doc_id", "left_semi")
    return docs.join(
        F.broadcast(sample_labels(trusted_ids, max_documents)), "doc_id", "left_semi"
    )


def classify_document_quality(
    spark: SparkSession, data_dir: str, max_trusted: int | None = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Compute quality metrics and filter flags for each document in ``data_dir``.

    The trusted corpus is a sample of at most ``max_trusted`` documents labelled as high quality.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = sample_trusted_documents(
        docs, read_table(spark, data_dir, "labels"), max_trusted
    )
    model = QualityModel.fit(trusted, raw=docs)
    return model.assess(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )
