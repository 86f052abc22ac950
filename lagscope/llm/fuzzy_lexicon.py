"""Matching words against a lexicon with up to one typing error.

The lexicon is a trie.  A Levenshtein automaton runs over the word and the
trie at the same time: a state holds every trie node that the word read so
far can stand for, with the number of errors spent.  States are built the
first time a word reaches them and then reused, so nearly every word is
dismissed after a few dictionary lookups.
"""

from __future__ import annotations

from collections.abc import Iterable


class FuzzyLexicon:
    """Terms with an automaton accepting words at edit distance 0 or 1.

    Terms shorter than `fuzzy_length` characters match exactly only.
    """

    def __init__(self, terms: Iterable[str], fuzzy_length: int = 5):
        self.children: list[dict[str, int]] = [{}]
        self.term_at: list[str | None] = [None]
        for term in sorted(set(terms)):
            node = 0
            for ch in term:
                node = self._child(node, ch)
            self.term_at[node] = term
        self.fuzzy_length = fuzzy_length
        self.numbers: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.accepts: list[tuple[str, int] | None] = []
        self.start = self._number({(0, 0)})

    def _child(self, node: int, ch: str) -> int:
        found = self.children[node].get(ch)
        if found is None:
            found = self.children[node][ch] = len(self.children)
            self.children.append({})
            self.term_at.append(None)
        return found

    def _number(self, reached: set[tuple[int, int]]) -> int:
        """The number of a state; -1 when no term can follow any more."""
        # A lexicon character missing from the word costs one error.
        closed = reached | {(c, 1) for n, e in reached if not e for c in self.children[n].values()}
        state = frozenset(p for p in closed if not (p[1] and (p[0], 0) in closed))
        if not state:
            return -1
        number = self.numbers.get(state)
        if number is None:
            number = self.numbers[state] = len(self.members)
            self.members.append(state)
            self.steps.append({})
            ends = [
                (errors, self.term_at[node])
                for node, errors in state
                if self.term_at[node] and (not errors or len(self.term_at[node]) >= self.fuzzy_length)
            ]
            self.accepts.append(min(ends)[::-1] if ends else None)
        return number

    def _step(self, state: int, ch: str) -> int:
        after = set()
        for node, errors in self.members[state]:
            nxt = self.children[node].get(ch)
            if nxt is not None:
                after.add((nxt, errors))
            if not errors:
                after.add((node, 1))  # an extra character in the word
                after.update((c, 1) for c in self.children[node].values())  # a wrong one
        found = self.steps[state][ch] = self._number(after)
        return found

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term within one error and its distance, or None."""
        state = self.start
        steps = self.steps
        for ch in word:
            nxt = steps[state].get(ch)
            if nxt is None:
                nxt = self._step(state, ch)
            if nxt < 0:
                return None
            state = nxt
        return self.accepts[state]
