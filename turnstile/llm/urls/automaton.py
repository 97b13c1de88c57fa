"""A Shift-And automaton that matches many wildcard patterns against many strings at once.

Each pattern step is one bit in a state vector of 64-bit words. The transition for each byte is
``state = (state << 1) & enter[byte] | state & stay[byte]``, so matching is linear in the input
length regardless of the number of wildcards. See Baeza-Yates and Gonnet, CACM 35(10), 1992.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from turnstile.llm.batches import lengths_to_offsets

# Limits the size of the broadcast masks, which take 64 bytes per step.
MAX_STEPS = 1 << 20
# Match strings in batches whose combined state fits in the CPU cache.
_STATE_WORDS_PER_BATCH = 1 << 16
_ONE, _TOP_BIT = np.uint64(1), np.uint64(63)


class Step(NamedTuple):
    """A pattern step matching one byte from ``enter``, then zero or more bytes from ``stay``."""

    enter: bytes
    stay: bytes = b""


def _word_and_mask(bit: int) -> tuple[int, np.uint64]:
    return bit // 64, np.uint64(1 << bit % 64)


class ShiftAnd:
    """Multi-pattern, full-string matcher. Entering a pattern's first step consumes no input."""

    def __init__(self, patterns: Sequence[Sequence[Step]]) -> None:
        self._bounds = lengths_to_offsets(np.array([len(steps) for steps in patterns]))
        if self._bounds[-1] > MAX_STEPS:
            raise ValueError(
                f"the patterns have more than {MAX_STEPS} steps; apply them in parts"
            )
        num_words = self._bounds[-1] // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        for first_bit, steps in zip(self._bounds.tolist(), patterns):
            for bit, step in enumerate(steps, first_bit):
                word, mask = _word_and_mask(bit)
                self._stay[list(step.stay), word] |= mask
                if bit == first_bit:
                    self._initial[word] |= mask
                else:
                    self._enter[list(step.enter), word] |= mask
                if bit == first_bit + len(steps) - 1:
                    self._final[word] |= mask

    def first_match(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or -1 if none matches."""
        sorted_indices = np.argsort([-len(string) for string in strings])
        matches = np.empty(len(strings), np.int64)
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self._initial), 1)
        for start in range(0, len(strings), batch_size):
            batch_indices = sorted_indices[start : start + batch_size]
            matches[batch_indices] = self._first_accepted(
                self._run([strings[i] for i in batch_indices])
            )
        return matches

    def _run(self, sorted_strings: list[bytes]) -> np.ndarray:
        """Return the final state of each string. The input must be sorted by descending length."""
        lengths = np.array([len(string) for string in sorted_strings])
        content = np.frombuffer(b"".join(sorted_strings), np.uint8)
        starts = lengths_to_offsets(lengths)
        states = np.tile(self._initial, (len(lengths), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            byte = content[starts[:num_active] + position]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP_BIT
            states[:num_active] = shifted & self._enter[byte] | state & self._stay[byte]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = (states & self._final).astype("<u8").view(np.uint8)
        lowest_set_bit = np.unpackbits(accepted, axis=1, bitorder="little").argmax(
            axis=1
        )
        pattern_index = np.searchsorted(self._bounds, lowest_set_bit, "right") - 1
        return np.where(accepted.any(axis=1), pattern_index, -1)
