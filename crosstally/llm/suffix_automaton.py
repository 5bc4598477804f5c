"""A generalised suffix automaton for matching word n-grams of any length against multiple sequences."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """State 0 is the initial state. Each state represents the n-grams with the same end positions, one per length from
    that of its suffix ``link`` (exclusive) to its ``longest`` (inclusive). Each word adds at most two states.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)

    def match(
        self, words: Iterable[int], max_length: float = float("inf")
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word, capped at ``max_length``."""
        transitions = self.moves
        link = self.link
        longest = self.longest
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                length = longest[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
            if length > max_length:
                length = max_length
                if longest[link[state]] == max_length:
                    state = link[state]
            yield state, length

    def _extend(self, last: int, word: int) -> int:
        if word in self.moves[last]:
            return self._exact_successor(last, word)
        state = self._new_state({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact_successor(last, word)
        return state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _new_state(self, transitions: dict[int, int], link: int, longest: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.moves) - 1
