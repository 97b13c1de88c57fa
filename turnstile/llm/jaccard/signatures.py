"""Prefix filtering on token combinations: any two similar sets share at least one signature.

Tokens are sorted from rare to frequent and assigned to classes by frequency. A token in the rarest
class is a signature by itself. Tokens of class k are hashed into groups, and any k tokens from one
group form a signature, which is far more selective than a single frequent token.

A *step* is a token that completes a signature. A candidate that shares none of the signatures from
a set's first m steps is missing at least m of its tokens. The prefix is therefore extended until it
has one more step than the number of tokens a similar set can be missing, and the step of the first
common signature bounds the overlap.
See Wang et al., "Local Similarity Search for Unstructured Text", SIGMOD 2016.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from math import ceil, comb
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.batches import arrow_schema, iter_slices

_BITMAP_WORDS = 16
_SIGNATURES_SCHEMA = (
    "doc_id long, size long, n_shared long, bitmap array<long>, "
    "signature array<long>, reach array<long>"
)


@dataclass(frozen=True)
class PrefixScheme:
    """The similarity threshold and the maximum document frequency of token classes 1, 2, etc."""

    threshold: Fraction
    class_limits: tuple[int, ...]

    def signatures(
        self, size: int, tokens: np.ndarray, doc_freqs: np.ndarray
    ) -> dict[int, int]:
        """Compute a set's signatures from its shared tokens, sorted from rare to frequent.

        Maps each signature to its *reach*: the size of the largest set that can still be similar
        if this is the first signature the two sets have in common.
        """
        classes = (1 + np.searchsorted(self.class_limits, doc_freqs)).tolist()
        numerator, denominator = self.threshold.as_integer_ratio()
        reach_by_signature: dict[int, int] = {}
        for n_groups in self._group_counts(size):
            for signature, overlap in self._prefix(
                size, tokens.tolist(), classes, n_groups
            ):
                reach = overlap * (numerator + denominator) // numerator - size
                if reach > reach_by_signature.get(signature, 0):
                    reach_by_signature[signature] = reach
        return reach_by_signature

    def _group_counts(self, size: int) -> set[int]:
        """Return the group counts needed to cover all possible matches for a set of this size.

        The count grows with set size so that each group yields only a few combinations. A pair uses
        the size of its smaller set, rounded down to a power of two. The count is low enough that
        the pair's common tokens cannot all fall into groups too small to form a signature.
        """
        max_uncovered_per_group = max(comb(len(self.class_limits) + 1, 2), 1)
        powers = range(ceil(self.threshold * size).bit_length() - 1, size.bit_length())
        return {
            self.threshold * 2**power // (2 * max_uncovered_per_group)
            for power in powers
        }

    def _prefix(
        self, size: int, tokens: list[int], classes: list[int], n_groups: int
    ) -> Iterator[tuple[int, int]]:
        overlap = len(tokens)
        min_overlap = ceil(self.threshold * size)
        tokens_by_group = defaultdict(list)
        for token, k in zip(tokens, classes):
            if overlap < min_overlap:
                return
            if k == 1 or not n_groups:
                yield token, overlap
                overlap -= 1
                continue
            group_tokens = tokens_by_group[k, token % n_groups]
            for combination in combinations(group_tokens, k - 1):
                yield reduce(xor, combination, token), overlap
            group_tokens.append(token)
            overlap -= len(group_tokens) >= k


def _parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    n_bits = 64 * _BITMAP_WORDS
    return np.packbits(np.bincount((tokens >> 32) % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )


def overlap_upper_bound(left: Column, right: Column) -> Column:
    """Return an upper bound on two sets' overlap from their ``n_shared`` and ``bitmap`` fields.

    Each bit that differs between the parity bitmaps implies a token that is in only one set.
    """
    hamming_distance = sum(
        F.bit_count(left["bitmap"][i].bitwiseXOR(right["bitmap"][i]))
        for i in range(_BITMAP_WORDS)
    )
    return F.shiftright(left["n_shared"] + right["n_shared"] - hamming_distance, 1)


def compute_signatures(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Compute signatures, their reach and a parity bitmap for each ``find_shared_shingles`` row."""
    schema = arrow_schema(_SIGNATURES_SCHEMA)

    def build_record(row: pa.StructScalar) -> dict:
        size = row["size"].as_py()
        tokens = row["tokens"].values.to_numpy()
        reach_by_signature = scheme.signatures(
            size, tokens, row["holders"].values.to_numpy()
        )
        return {
            "doc_id": row["doc_id"].as_py(),
            "size": size,
            "n_shared": len(tokens),
            "bitmap": _parity_bitmap(tokens),
            "signature": list(reach_by_signature),
            "reach": list(reach_by_signature.values()),
        }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_struct_array()
            for row_slice in iter_slices(batch["tokens"]):
                yield pa.RecordBatch.from_pylist(
                    [build_record(row) for row in rows[row_slice]], schema
                )

    return sets.mapInArrow(process_batches, _SIGNATURES_SCHEMA)
