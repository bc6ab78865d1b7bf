"""A generalized suffix automaton that accepts every substring of a set of token sequences.

See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

_ROOT_STATE = 0


class Match(NamedTuple):
    """A match of ``length`` tokens with exclusive ends ``end`` (text) and ``template_end`` (template)."""

    template: int
    end: int
    template_end: int
    length: int


class SuffixAutomaton:
    def __init__(self, templates: Sequence[Sequence[int]], min_match_length: int):
        self._templates = [list(t) for t in templates]
        self._shortest = min_match_length
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for tokens in self._templates:
            state = _ROOT_STATE
            for token in tokens:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for template, tokens in enumerate(self._templates):
            for end, (state, _) in enumerate(self.matching_statistics(tokens), 1):
                for suffix in self._long_suffixes(state):
                    self._ends[suffix].append((template, end))

    def matching_statistics(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest suffix found in a template."""
        transitions = self._moves
        state = _ROOT_STATE
        length = 0
        for token in tokens:
            while state != _ROOT_STATE and token not in transitions[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(self, tokens: Sequence[int]) -> Iterator[Match]:
        """Yield all matches of at least ``min_match_length`` tokens that cannot extend left or right."""
        for end, (state, length) in enumerate(self.matching_statistics(tokens), 1):
            if length < self._shortest:
                continue
            lengths: dict[tuple[int, int], int] = {}
            for suffix in self._long_suffixes(state):
                for occurrence in self._ends[suffix]:
                    lengths.setdefault(occurrence, min(length, self._longest[suffix]))
            lookahead = list(tokens[end : end + 1])
            for (template, template_end), match_length in lengths.items():
                if (
                    not lookahead
                    or self._templates[template][template_end : template_end + 1]
                    != lookahead
                ):
                    yield Match(template, end, template_end, match_length)

    def _long_suffixes(self, state: int) -> Iterator[int]:
        while self._longest[state] >= self._shortest:
            yield state
            state = self._link[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._solid_move(last, token)
        new_state = self._add_state({}, _ROOT_STATE, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._solid_move(last, token)
        return new_state

    def _solid_move(self, state: int, token: int) -> int:
        """Return the transition's target state, cloning it if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
