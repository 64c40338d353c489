"""A word-level suffix automaton (Blumer et al., 1985) for computing matching statistics."""

from collections.abc import Hashable, Sequence

MatchingStatistics = tuple[list[int], list[int]]


class SuffixAutomaton:
    """Recognizes every word-level substring of a reference text, with at most two states per word.

    Both `extend` and `match` return matching statistics: for each input word, the length of the
    longest substring that ends at that word and also occurs in the reference, and the end position
    of one such occurrence in the reference.
    """

    def __init__(self):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._end = [-1]
        self._last = 0

    def __len__(self) -> int:
        return self._length[self._last]

    def extend(self, words: Sequence[Hashable]) -> MatchingStatistics:
        """Append ``words`` to the reference, matching each against all preceding text."""
        transitions = self._moves
        link = self._link
        length = self._length
        match_lengths, match_ends = [], []
        for position, word in enumerate(words, len(self)):
            state, self._last = self._last, self._add_state(
                {}, 0, position + 1, position
            )
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = self._last
                state = link[state]
            suffix_state = transitions[state][word] if state >= 0 else 0
            if suffix_state and length[suffix_state] > length[state] + 1:
                original = suffix_state
                clone_length = length[state] + 1
                suffix_state = self._add_state(
                    dict(transitions[original]),
                    link[original],
                    clone_length,
                    self._end[original],
                )
                link[original] = suffix_state
                while state >= 0 and transitions[state][word] == original:
                    transitions[state][word] = suffix_state
                    state = link[state]
            link[self._last] = suffix_state
            match_lengths.append(length[suffix_state])
            match_ends.append(self._end[suffix_state])
        return match_lengths, match_ends

    def match(self, words: Sequence[Hashable]) -> MatchingStatistics:
        """Match ``words`` against the reference, in time linear in the number of words."""
        transitions = self._moves
        link = self._link
        length = self._length
        end = self._end
        match_lengths, match_ends = [], []
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            match_lengths.append(match_length)
            match_ends.append(end[state])
        return match_lengths, match_ends

    def _add_state(
        self, transitions: dict[Hashable, int], link: int, length: int, end: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._length.append(length)
        self._end.append(end)
        return len(self._moves) - 1
