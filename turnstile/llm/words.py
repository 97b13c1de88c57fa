"""Vectorized 64-bit hashing of words and word n-grams into flat NumPy arrays."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnstile.llm.batches import lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values. Distinct inputs never collide."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


class Hashes(NamedTuple):
    """Hashes for a batch of texts, with text i stored in ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.bounds)

    def distinct(self) -> "Hashes":
        """Return each text's distinct hashes in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        first_indices = np.flatnonzero(is_first[:-1])
        return Hashes(
            values[first_indices], np.searchsorted(first_indices, self.bounds)
        )

    def spaced(self, pad_width: int, filler: int) -> tuple[np.ndarray, np.ndarray]:
        """Insert ``pad_width`` fillers at each text boundary; return values and start offsets."""
        padded = np.insert(
            self.values, np.repeat(self.bounds, pad_width), np.uint64(filler)
        )
        return padded, self.bounds[:-1] + pad_width * np.arange(1, len(self.bounds))


def hash_words(
    texts: pa.Array, separators: bytes, stem_bytes: int | None = None
) -> Hashes:
    """Tokenize on ASCII ``separators`` and spaces, lowercase A-Z, and hash each word.

    Null texts have no words. If ``stem_bytes`` is set, words are truncated to that many bytes.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    content = (
        terminated.buffers()[2][: text_offsets[-1]]
        .to_pybytes()
        .translate(translation_table)
        + b" " * 8
    )

    in_word = np.frombuffer(content, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = (boundaries[1::2] - boundaries[::2]).clip(1, stem_bytes)
    return Hashes(
        _hash_runs(content, starts, lengths), np.searchsorted(starts, text_offsets)
    )


def _hash_runs(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks. Most words fit in a single block."""
    blocks = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    heads = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * _GOLDEN_GAMMA)

    long_runs = np.flatnonzero(lengths > 8)
    if len(long_runs):
        tail_counts = (lengths[long_runs] - 1) // 8
        run_index = np.repeat(long_runs, tail_counts)
        offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tails = (
            blocks[starts[run_index] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[run_index] - offset, 8)]
        )
        tail_hashes = mix64(mix64(tails) + offset.astype(np.uint64))
        hashes[long_runs] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete sliding window of ``n`` words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    combined = word_hashes[:num_ngrams].copy()
    for offset in range(1, n):
        combined *= _GOLDEN_GAMMA
        combined += word_hashes[offset : offset + num_ngrams]
    return mix64(combined)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Hashes:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words = hash_words(texts, WHITE_SPACE)
    padded, starts = words.spaced(shingle_words - 1, filler=0)
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_words + 1, 1))
    shingles = hash_ngrams(padded, shingle_words)[concat_ranges(starts, counts)]
    return Hashes(shingles, lengths_to_offsets(counts)).distinct()
