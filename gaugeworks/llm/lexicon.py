"""Fuzzy term matching using a lexicon trie intersected with Levenshtein automata.

Each state holds the trie nodes reachable from the input consumed so far, with the minimum edit distance to
each. DFA states are built lazily and cached. Once the cache is warm, matching costs one table lookup per
character regardless of lexicon size, and most words are rejected after a few characters.
"""

from collections.abc import Collection
from typing import NamedTuple

# The state cache is reset once it exceeds this size.
_MAX_STATES = 50_000


class Match(NamedTuple):
    term: str
    edits: int


def max_edit_distance(term: str) -> int:
    """Return the edit limit for a term. Short terms get less because they are one edit from many common words."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


class _TrieNode:
    def __init__(self):
        self.children: dict[str, _TrieNode] = {}
        self.term: str | None = None
        self.allowance = 0


class _State(dict):
    """A DFA state that maps each character to the next state, or to None if no term can still match."""

    def __init__(
        self, automaton: "LexiconAutomaton", edits_by_node: dict[_TrieNode, int]
    ):
        super().__init__()
        self._automaton = automaton
        self._reached = edits_by_node
        candidates = sorted(
            (edits, node.term) for node, edits in edits_by_node.items() if node.term
        )
        self.match = next(
            (
                Match(term, edits)
                for edits, term in candidates
                if edits <= max_edit_distance(term)
            ),
            None,
        )

    def __missing__(self, char: str) -> "_State | None":
        frontier = []
        for node, edits in self._reached.items():
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (expected != char))
                for expected, child in node.children.items()
            ]
        next_state = self[char] = self._automaton.state_after(frontier)
        return next_state


class LexiconAutomaton:
    def __init__(self, terms: Collection[str]):
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.allowance = max(node.allowance, max_edit_distance(term))
        self._reset()

    def _reset(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self.state_after([(self._root, 0)])

    def state_after(self, frontier: list[tuple[_TrieNode, int]]) -> _State | None:
        """Return the state for these nodes and all nodes reachable by deletions within the edit limit."""
        edits_by_node: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < edits_by_node.get(node, node.allowance + 1):
                edits_by_node[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        if not edits_by_node:
            return None
        key = frozenset(edits_by_node.items())
        if key not in self._states:
            self._states[key] = _State(self, edits_by_node)
        return self._states[key]

    def nearest(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, breaking ties lexicographically."""
        if len(self._states) > _MAX_STATES:
            self._reset()
        state = self._start
        for char in word:
            state = state[char]
            if state is None:
                return None
        return state.match
