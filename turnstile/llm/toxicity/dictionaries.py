"""Measure the bytes saved per text window by a toxic Zstandard dictionary over a non-toxic one.

Two design choices keep the signal detectable when only one word in fifty is offensive:

- Words and their stems are first hashed to eight-byte codes. Every dictionary word then saves the
  same number of bytes, and coincidental substring matches save nothing.
- Each dictionary is trained on what discriminates its class from the other. Zstandard's built-in
  trainer sees one class at a time and would fill both dictionaries with the same common text.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from turnstile.llm.batches import lengths_to_offsets, concat_ranges
from turnstile.llm.words import NOT_ALPHANUMERIC, Hashes, hash_words

# Maximum number of codes per dictionary.
DICTIONARY_CODES = 8192

_WINDOW_CODES = 64
_SEGMENT_WINDOWS = 4
SEGMENT_CODES = _SEGMENT_WINDOWS * _WINDOW_CODES

_STEM_BYTES = 5
# Without padding, Zstandard stores barely compressible windows raw, which hides small savings.
_PADDING = bytes(32)
# Added to each text's code count so that one word cannot dominate the score of a very short text.
_SMOOTHING_CODES = 64


def encode_words(texts: pa.Array) -> Hashes:
    """Encode each text as word hash codes, inserting a stem code after every long word."""
    lowered = pc.utf8_lower(texts)
    words = hash_words(lowered, NOT_ALPHANUMERIC)
    stems = hash_words(lowered, NOT_ALPHANUMERIC, _STEM_BYTES).values
    long_word_indices = np.flatnonzero(stems != words.values)
    codes = np.insert(words.values, long_word_indices + 1, ~stems[long_word_indices])
    return Hashes(
        codes, words.bounds + np.searchsorted(long_word_indices, words.bounds)
    )


def savings_density(bytes_saved: np.ndarray, n_codes: np.ndarray | int) -> np.ndarray:
    """Return the bytes saved per 100 codes, smoothed for short texts."""
    return 100 * bytes_saved / (n_codes + _SMOOTHING_CODES)


def _split_into_windows(codes: Hashes) -> tuple[list[bytes], np.ndarray]:
    """Split each text into evenly sized windows, and return them with their text indices."""
    n_windows = -(-codes.counts // _WINDOW_CODES)
    text_indices = np.repeat(np.arange(len(n_windows)), n_windows)
    window_indices = concat_ranges(np.zeros_like(n_windows), n_windows)
    starts = (
        codes.bounds[text_indices]
        + window_indices * codes.counts[text_indices] // n_windows[text_indices]
    )
    content = codes.values.tobytes()
    offsets = [*(codes.values.itemsize * starts).tolist(), len(content)]
    return [
        content[start:stop] + _PADDING for start, stop in pairwise(offsets)
    ], text_indices


def _compressed_lengths(dictionary: bytes, windows: list[bytes]) -> np.ndarray:
    # Negative levels skip entropy coding of literals, which would gain nothing on random codes.
    params = zstandard.ZstdCompressionParameters.from_level(-1, hash_log=17)
    # Pad to a fixed size: Zstandard tunes its search by dictionary size, which would bias results.
    padded = dictionary.rjust(8 * DICTIONARY_CODES, b"\xff")
    zstd_dict = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


@dataclass(frozen=True)
class Dictionaries:
    """The toxic and non-toxic compression dictionaries, at most 64 kB each."""

    toxic: bytes
    ordinary: bytes

    def evidence(self, texts: pa.Array, thresholds: tuple[int, ...]) -> np.ndarray:
        """Return the ``savings_density`` and maximum segment savings for each text and threshold.

        A window's savings count only if they reach the threshold.
        """
        codes = encode_words(texts)
        windows, text_indices = _split_into_windows(codes)
        savings = _compressed_lengths(self.ordinary, windows)
        savings -= _compressed_lengths(self.toxic, windows)

        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        segment_ends = np.minimum(
            np.arange(len(windows)) + _SEGMENT_WINDOWS, bounds[text_indices + 1]
        )
        features = np.zeros((len(texts), len(thresholds), 2))
        for i, threshold in enumerate(thresholds):
            prefix_sums = lengths_to_offsets(savings * (savings >= threshold))
            features[:, i, 0] = savings_density(
                np.diff(prefix_sums[bounds]), codes.counts
            )
            np.maximum.at(
                features[:, i, 1],
                text_indices,
                prefix_sums[segment_ends] - prefix_sums[:-1],
            )
        return features
