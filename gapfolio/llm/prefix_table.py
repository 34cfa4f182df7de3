"""Single-pass, left-to-right byte-pair encoding (BPE) without a priority queue of merges.

BPE repeatedly merges the two adjacent pieces whose concatenation has the highest score, choosing the
leftmost on ties. A sequence of pieces is the encoding of its text if and only if every adjacent pair is
*compatible*: encoding the pair in isolation yields the same two pieces. Each prefix therefore has exactly one
possible last piece: the vocabulary match ending there that is compatible with the preceding piece.
"""

import math
from collections.abc import Mapping

import ahocorasick

PAIR_CACHE_SIZE = 1 << 19
NO_MERGE = -math.inf

# A piece's state at each merge step: (first part, last part, score of the next merge).
MergeHistory = list[tuple[str, str, float]]


class PrefixTable:
    """BPE tokenizer for a vocabulary given as a mapping from piece to score."""

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        # Merging starts from single characters, so include those that are not in the vocabulary too.
        candidates = {*scores, *"".join(scores)}
        self.histories = {
            piece: history for piece in candidates if (history := self._history(piece))
        }
        self.automaton = ahocorasick.Automaton()
        self.verdicts: dict[str, dict[str, bool]] = {
            piece: {} for piece in self.histories
        }
        self.remembered = 0
        for piece, pair_cache in self.verdicts.items():
            self.automaton.add_word(piece, (piece, len(piece), pair_cache))
        self.automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces. Each out-of-vocabulary character becomes its own piece."""
        # last_piece[end] is the last piece of text[:end + 1]. Index -1 is a sentinel for the empty prefix.
        last_piece: list[str | None] = [None] * (len(text) + 1)
        for end, (piece, length, pair_cache) in self.automaton.iter(text):
            if last_piece[end] is None:
                prev_piece = last_piece[end - length]
                is_compatible = prev_piece is None or pair_cache.get(prev_piece)
                if is_compatible or (
                    is_compatible is None and self._remember(prev_piece, piece)
                ):
                    last_piece[end] = piece

        pieces, end = [], len(text) - 1
        while end >= 0:
            pieces.append(piece := last_piece[end] or text[end])
            end -= len(piece)
        pieces.reverse()
        return pieces

    def _history(self, piece: str) -> MergeHistory | None:
        """Return the merge steps that build ``piece`` from its characters, or None if it is unreachable."""
        parts, states = list(piece), []
        while len(parts) > 1:
            scores = [
                self.scores.get(left + right, NO_MERGE)
                for left, right in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == NO_MERGE:
                return None
            states.append((parts[0], parts[-1], best_score))
            merge_idx = scores.index(best_score)
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return [*states, (piece, piece, NO_MERGE)]

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both merge histories and return True if no cross-boundary merge ever takes priority."""
        left_states = iter(self.histories[left])
        right_states = iter(self.histories[right])
        (_, tail, left_score), (head, _, right_score) = next(left_states), next(
            right_states
        )
        while True:
            boundary_score = self.scores.get(tail + head, NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == NO_MERGE:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left_states)
            else:
                head, _, right_score = next(right_states)

    def _remember(self, left: str, right: str) -> bool:
        self.remembered += 1
        if self.remembered % PAIR_CACHE_SIZE == 0:
            for pair_cache in self.verdicts.values():
                pair_cache.clear()
        is_compatible = self.verdicts[right][left] = self._compatible(left, right)
        return is_compatible
