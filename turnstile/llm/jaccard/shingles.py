"""Compute each document's shingle set and reduce it to the shingles shared with other documents.

Most shingles occur only once in a corpus and cannot contribute to an overlap. A set is therefore
fully described by its size and shared shingles, and documents with too few of those can be pruned.
Finding them is the only step that shuffles all shingles, each encoded as an eight-byte token.
"""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    prepare_workers,
    concat_ranges,
    run_offsets,
    iter_slices,
)
from turnstile.llm.words import Hashes, mix64, shingle_sets
from turnstile.operators.ordered import get_hot_group_threshold
from turnstile.scratch import materialize

# Target partition size. A task counts one partition of tokens at a time.
_TOKENS_PER_PART = 1 << 20
# A token found in at least this many texts of one slice may be a hot key across the corpus.
_MIN_HOT_TOKEN_COUNT = 4
# Caps the broadcast at 16 MB. A token beyond this rank accounts for under a millionth of all tokens
# and is counted without salting.
_MAX_HOT_TOKENS = 1 << 20

_SET_SUMMARY_SCHEMA = (
    "doc_id long, spread long, n_shingles long, digest binary, "
    "crowded array<struct<token long, holders long>>"
)
_PARTITIONED_TOKENS_SCHEMA = "part long, docs array<long>, tokens array<long>"
_SHARED_SHINGLES_SCHEMA = (
    "doc_id long, size long, tokens array<long>, holders array<long>"
)


class _ShingleSlice(NamedTuple):
    ids: np.ndarray
    sets: Hashes
    digests: list[bytes]

    def without_copies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate by shingle set, keeping the smallest id, and return ids, sizes and tokens."""
        row_by_digest = {
            self.digests[row]: row for row in np.argsort(self.ids)[::-1].tolist()
        }
        rows = np.fromiter(row_by_digest.values(), np.int64)
        sizes = self.sets.counts[rows]
        return (
            self.ids[rows],
            sizes,
            self.sets.values[concat_ranges(self.sets.bounds[rows], sizes)],
        )


def _read_slices(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[_ShingleSlice]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            sets = shingle_sets(batch["text"][row_slice], shingle_words)
            tokens_per_doc = np.split(sets.values, sets.bounds[1:-1])
            digests = [
                blake2b(tokens, digest_size=16).digest() for tokens in tokens_per_doc
            ]
            yield _ShingleSlice(batch["doc_id"][row_slice].to_numpy(), sets, digests)


def _partition_hash(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) >> np.uint64(1)).view(np.int64)


def _find_hot_tokens(tokens: np.ndarray) -> pa.StructArray:
    sorted_tokens = np.sort(tokens).view(np.int64)
    shifted = sorted_tokens[_MIN_HOT_TOKEN_COUNT - 1 :]
    hot_tokens, excess = np.unique(
        shifted[shifted == sorted_tokens[: len(shifted)]], return_counts=True
    )
    return pa.StructArray.from_arrays(
        [hot_tokens, excess + _MIN_HOT_TOKEN_COUNT - 1], ["token", "holders"]
    )


def summarise_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute ``n_shingles`` and a 128-bit shingle set ``digest`` for each (doc_id, text) row.

    Two more columns support ``find_shared_shingles``: ``spread`` is a hash for partitioning
    documents evenly, and ``crowded`` lists each slice's candidate hot tokens on one of its rows.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _read_slices(batches, shingle_words):
            hot_tokens = _find_hot_tokens(chunk.without_copies()[2])
            yield pa.record_batch(
                {
                    "doc_id": chunk.ids,
                    "spread": _partition_hash(chunk.ids),
                    "n_shingles": chunk.sets.counts,
                    "digest": pa.array(chunk.digests, pa.binary()),
                    "crowded": to_list_array(
                        hot_tokens, np.r_[0, np.full(len(chunk.ids), len(hot_tokens))]
                    ),
                }
            )

    prepare_workers(docs.sparkSession)
    return materialize(docs.mapInArrow(summarise_batches, _SET_SUMMARY_SCHEMA))


class _HotTokens(NamedTuple):
    """Sorted tokens that are too frequent to be sent to one task, with their estimated counts."""

    tokens: np.ndarray
    holders: np.ndarray

    @classmethod
    def among(cls, summaries: DataFrame) -> "_HotTokens":
        candidates = summaries.select(F.inline("crowded"))
        counts = candidates.groupBy("token").agg(F.sum("holders").alias("n"))
        hot_tokens = counts.where(
            F.col("n") >= get_hot_group_threshold(summaries.sparkSession)
        )
        table = (
            hot_tokens.orderBy(F.desc("n"), "token")
            .limit(_MAX_HOT_TOKENS)
            .toArrow()
            .sort_by("token")
        )
        return cls(table["token"].to_numpy(), table["n"].to_numpy())

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hot tokens in ``tokens`` and their estimated counts."""
        if not len(self.tokens):
            return np.empty(0, np.int64), self.holders
        indices = np.searchsorted(self.tokens[:-1], tokens)
        positions = np.flatnonzero(self.tokens[indices] == tokens)
        return positions, self.holders[indices[positions]]


def _pack_by_partition(
    partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per partition, with that partition's values of each column as a list."""
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    sorted_ids = partition_ids[order]
    offsets = run_offsets(sorted_ids)
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"part": sorted_ids[offsets[:-1]], **list_columns})


def _flatten_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def find_shared_shingles(
    docs: DataFrame,
    summaries: DataFrame,
    representatives: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``representatives`` whose fraction of shared shingles is at least ``threshold``.

    ``representatives`` is a subset of the documents in ``summaries``. Each result row has the set's
    ``size``, its shared ``tokens`` from rarest to most frequent, and each token's document frequency
    (``holders``). A token's frequency is consistent across rows, but may or may not include exact
    duplicates of a text.
    """
    sc = docs.sparkSession.sparkContext
    n_tokens = summaries.agg(F.zeroifnull(F.sum("n_shingles"))).first()[0]
    n_partitions = max(n_tokens // _TOKENS_PER_PART + 1, sc.defaultParallelism)
    hot_tokens = sc.broadcast(_HotTokens.among(summaries))

    def partition_by_token(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _read_slices(batches, shingle_words):
            ids, sizes, tokens = chunk.without_copies()
            token_doc_ids = np.repeat(ids, sizes)
            tokens = tokens.view(np.int64)
            partition_ids = tokens % n_partitions
            hot_positions = hot_tokens.value.find(tokens)[0]
            partition_ids[hot_positions] = (
                _partition_hash(tokens[hot_positions] ^ token_doc_ids[hot_positions])
                % n_partitions
            )
            yield _pack_by_partition(partition_ids, docs=token_doc_ids, tokens=tokens)

    def count_and_partition_by_doc(partition: pa.Table) -> pa.Table:
        token_doc_ids, tokens = _flatten_columns(partition, "docs", "tokens")
        order = np.argsort(tokens)
        run_lengths = np.diff(run_offsets(tokens[order]))
        doc_freqs = np.empty_like(tokens)
        doc_freqs[order] = np.repeat(run_lengths, run_lengths)
        hot_positions, estimates = hot_tokens.value.find(tokens)
        doc_freqs[hot_positions] = estimates
        token_doc_ids, tokens, doc_freqs = (
            values[doc_freqs > 1] for values in (token_doc_ids, tokens, doc_freqs)
        )
        return pa.table(
            _pack_by_partition(
                _partition_hash(token_doc_ids) % n_partitions,
                docs=token_doc_ids,
                tokens=tokens,
                holders=doc_freqs,
            )
        )

    def assemble_sets(partition: pa.Table, doc_sizes: pa.Table) -> pa.Table:
        token_doc_ids, tokens, doc_freqs = _flatten_columns(
            partition, "docs", "tokens", "holders"
        )
        order = np.lexsort((tokens, doc_freqs, token_doc_ids))
        ids = doc_sizes["doc_id"].to_numpy()
        sizes = doc_sizes["n_shingles"].to_numpy()
        starts, stops = (
            np.searchsorted(token_doc_ids[order], ids, side)
            for side in ("left", "right")
        )
        meets_threshold = (
            stops - starts
        ) * threshold.denominator >= sizes * threshold.numerator
        lengths = (stops - starts)[meets_threshold]
        indices = order[concat_ranges(starts[meets_threshold], lengths)]
        offsets = lengths_to_offsets(lengths)
        return pa.table(
            {
                "doc_id": ids[meets_threshold],
                "size": sizes[meets_threshold],
                "tokens": to_list_array(tokens[indices], offsets),
                "holders": to_list_array(doc_freqs[indices], offsets),
            }
        )

    token_counts = materialize(
        docs.mapInArrow(partition_by_token, _PARTITIONED_TOKENS_SCHEMA)
        .groupBy("part")
        .applyInArrow(
            count_and_partition_by_doc,
            f"{_PARTITIONED_TOKENS_SCHEMA}, holders array<long>",
        )
    )
    doc_sizes = representatives.select(
        (F.col("spread") % n_partitions).alias("part"), "doc_id", "n_shingles"
    )
    cogrouped = token_counts.groupBy("part").cogroup(doc_sizes.groupBy("part"))
    return materialize(cogrouped.applyInArrow(assemble_sets, _SHARED_SHINGLES_SCHEMA))
