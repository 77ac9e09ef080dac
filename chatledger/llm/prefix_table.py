"""Single-pass, left-to-right byte-pair encoding using a table of each prefix's last token.

Standard BPE repeatedly merges the best-ranked adjacent pair. Its output can be characterised
locally: a token sequence is the encoding of its text if and only if every adjacent pair is
*compatible*, meaning that the pair's concatenated text encodes to those same two tokens. Of all the
tokens ending at a given position, exactly one is therefore compatible with the last token of the
preceding prefix. An Aho-Corasick automaton enumerates the candidates, and backtracking through the
completed table recovers the encoding.
"""

from collections.abc import Mapping
from itertools import pairwise
from math import inf

import ahocorasick

# Maximum number of cached compatibility results. The cache is cleared when it is full.
_PAIR_CACHE_SIZE = 1 << 18
_START = -1


class PrefixTableEncoder:
    """BPE encoder for texts whose characters are all tokens. Merges by lowest rank, then leftmost."""

    def __init__(self, ids: Mapping[str, int], ranks: Mapping[str, float]):
        self._ranks = dict(ranks)
        self._pieces = {token_id: piece for piece, token_id in ids.items()}
        self._automaton = ahocorasick.Automaton()
        for piece, token_id in ids.items():
            self._automaton.add_word(piece, (token_id, len(piece)))
        self._automaton.make_automaton()
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        self._answers: dict[int, bool] = {}

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids in linear time."""
        last_tokens = [_START] + [None] * len(text)
        pair_cache = self._answers
        for position, (token, length) in self._automaton.iter(text):
            if last_tokens[position + 1] is None:
                prev_token = last_tokens[position + 1 - length]
                compatible = pair_cache.get(prev_token << 32 | token)
                if compatible or (
                    compatible is None and self._learn(prev_token, token)
                ):
                    last_tokens[position + 1] = token

        ids, end = [], len(text)
        while end:
            ids.append(last_tokens[end])
            end -= len(self._pieces[last_tokens[end]])
        return ids[::-1]

    def are_compatible(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens both form before any merge crosses their boundary."""
        left_history = self._history(left)
        right_history = self._history(right)
        if not (left_history and right_history):
            return False
        left_step = right_step = 0
        while True:
            left_rank, _, left_edge = left_history[left_step]
            right_rank, right_edge, _ = right_history[right_step]
            boundary_rank = self._ranks.get(left_edge + right_edge, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _learn(self, prev_token: int, token: int) -> bool:
        if len(self._answers) >= _PAIR_CACHE_SIZE:
            self._answers.clear()
        is_first = prev_token == _START
        compatible = (
            bool(self._history(token))
            if is_first
            else self.are_compatible(prev_token, token)
        )
        self._answers[prev_token << 32 | token] = compatible
        return compatible

    def _history(self, token: int) -> list[tuple[float, str, str]]:
        """Return a token's merge history as (next merge rank, first part, last part) per step.

        The history is empty if the token is unreachable by merging.
        """
        if token not in self._histories:
            parts, steps = list(self._pieces[token]), []
            while True:
                ranks = [
                    self._ranks.get(left + right, inf)
                    for left, right in pairwise(parts)
                ]
                best_rank = min(ranks, default=inf)
                steps.append((best_rank, parts[0], parts[-1]))
                if best_rank == inf:
                    break
                index = ranks.index(best_rank)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[token] = steps if len(parts) == 1 else []
        return self._histories[token]
