"""Generalised suffix automaton: a linear-size index of all substrings of multiple token sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Each state holds substrings with the same end positions; its suffix link points to the next shorter suffix."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

    def matching_statistics(
        self, tokens: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """For each ``(position, token)``, yield ``(position, length, state)`` for the longest match ending there.

        Skipped positions are treated as unknown tokens, which a match cannot span.
        """
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        state = length = next_position = 0
        for position, token in tokens:
            if position != next_position:
                state = length = 0
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, _ROOT)
            length = length + 1 if state else 0
            next_position = position + 1
            yield position, length, state

    def suffixes(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Follow suffix links from a match, yielding each state and its longest suffix length, down to ``min_length``."""
        while length >= min_length:
            yield state, length
            state = self._links[state]
            length = self._longest[state]

    def occurrences(
        self, sequences: Sequence[Sequence[int]], min_length: int
    ) -> dict[int, list[tuple[int, int]]]:
        """Map states to the ``(sequence index, end position)`` of their substrings of at least ``min_length``."""
        end_positions = defaultdict(list)
        for sequence_idx, sequence in enumerate(sequences):
            for position, length, state in self.matching_statistics(
                enumerate(sequence)
            ):
                for suffix_state, _ in self.suffixes(state, length, min_length):
                    end_positions[suffix_state].append((sequence_idx, position))
        return dict(end_positions)

    def endings(self, sequences: Sequence[Sequence[int]]) -> list[tuple[int, ...]]:
        """For each state, return the indices of the ``sequences`` that are suffixes of its longest substring."""
        suffix_matches: list[tuple[int, ...]] = [()] * len(self._moves)
        for sequence_idx, sequence in enumerate(sequences):
            *_, (_, _, state) = self.matching_statistics(enumerate(sequence))
            suffix_matches[state] += (sequence_idx,)
        for state in sorted(
            range(1, len(suffix_matches)), key=self._longest.__getitem__
        ):
            suffix_matches[state] += suffix_matches[self._links[state]]
        return suffix_matches

    def _extend(self, last: int, token: int) -> int:
        """Return the state for the longest substring of ``last`` followed by ``token``, creating it if needed."""
        if token in self._moves[last]:
            return self._exact_target(last, token)
        state = self._new_state(self._longest[last] + 1, _ROOT, {})
        while last != -1 and token not in self._moves[last]:
            self._moves[last][token] = state
            last = self._links[last]
        if last != -1:
            self._links[state] = self._exact_target(last, token)
        return state

    def _exact_target(self, source: int, token: int) -> int:
        """Return the state reached from ``source`` on ``token``, cloning it if it also represents longer substrings."""
        target = self._moves[source][token]
        if self._longest[target] == self._longest[source] + 1:
            return target
        clone = self._new_state(
            self._longest[source] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while source != -1 and self._moves[source].get(token) == target:
            self._moves[source][token] = clone
            source = self._links[source]
        return clone

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
