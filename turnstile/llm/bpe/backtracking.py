"""Exact byte-pair encoding of a word in linear time, without replaying the merges.

Two tokens are *compatible* if encoding their concatenated text yields exactly those two tokens. A
word's encoding is its only segmentation in which all adjacent tokens are compatible. The encoder
greedily takes the longest matching token and backtracks at a dead end. Since every prefix has
exactly one encoding, a position that has failed once is never retried.
"""

from collections.abc import Mapping, Sequence
from math import inf

import ahocorasick

# Maximum size of the pair compatibility cache, which is filled lazily and cleared when full.
_REMEMBERED_PAIRS = 1 << 17
_UNMERGED = -1


class BacktrackingEncoder:
    """Encodes words that consist of the characters in ``symbols``.

    ``symbols`` maps each character to its token id. ``merges`` lists (left, right, merged) token ids
    in rank order; a merge rule may only use base tokens and tokens produced by earlier rules.
    """

    def __init__(
        self, symbols: Mapping[str, int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._made_at = dict.fromkeys(symbols.values(), _UNMERGED)
        self._merges = merges
        token_texts = self._spell_tokens(symbols)

        self._matcher = ahocorasick.Automaton()
        for token, token_text in token_texts.items():
            self._matcher.add_word(token_text, token)
        self._matcher.make_automaton()
        self._length = {
            token: len(token_text) for token, token_text in token_texts.items()
        }
        self._shorter = {
            token: self._longest_start(text[:-1]) for token, text in token_texts.items()
        }
        self._pairs: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        """Return the token ids that applying the merges in rank order would produce."""
        lengths = self._length
        prefix_tokens = self._shorter
        is_compatible = self._compatible
        longest_match: list[int | None] = [None] * (len(word) + 1)
        for last_index, match in self._matcher.iter(word):
            longest_match[last_index + 1 - lengths[match]] = match

        tokens: list[int] = []
        dead_end = bytearray(len(word) + 1)
        position, token = 0, longest_match[0]
        while position < len(word):
            if token is None:
                dead_end[position] = True
                previous_token = tokens.pop()
                position = position - lengths[previous_token]
                token = prefix_tokens[previous_token]
                continue
            end = position + lengths[token]
            if dead_end[end] or (tokens and not is_compatible(tokens[-1], token)):
                token = prefix_tokens[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return tokens

    def _spell_tokens(self, symbols: Mapping[str, int]) -> dict[int, str]:
        """Map each reachable token to its text, skipping merges that an earlier rule always preempts."""
        token_texts = {token: symbol for symbol, token in symbols.items()}
        defined = set(token_texts)
        for rank, (left, right, merged) in enumerate(self._merges):
            if left not in defined or right not in defined:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            defined.add(merged)
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, rank)
            ):
                token_texts[merged], self._made_at[merged] = (
                    token_texts[left] + token_texts[right],
                    rank,
                )
        return token_texts

    def _longest_start(self, text: str) -> int | None:
        while text and text not in self._matcher:
            text = text[:-1]
        return self._matcher.get(text) if text else None

    def _compatible(self, left: int, right: int) -> bool:
        cache_key = left << 30 | right
        if cache_key not in self._pairs:
            if len(self._pairs) >= _REMEMBERED_PAIRS:
                self._pairs.clear()
            self._pairs[cache_key] = self._stay_apart(left, right)
        return self._pairs[cache_key]

    def _stay_apart(self, left: int, right: int, rank_limit: float = inf) -> bool:
        """Return True if no rule before ``rank_limit`` merges across the boundary of two tokens.

        Undoing the tokens' merges in reverse order reveals every pair that was adjacent at the
        boundary, and the rank up to which it was. Each rule is applied from left to right.
        """
        while self._rank.get((left, right), inf) >= rank_limit:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                left = self._merges[left_rank][1]
                rank_limit = left_rank
            elif right_rank != _UNMERGED:
                right = self._merges[right_rank][0]
                rank_limit = right_rank + 1
            else:
                return True
        return False
