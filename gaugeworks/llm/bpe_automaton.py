"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts from one state with a self-loop for each base symbol, and each merge (left, right) adds a gadget:

- Wherever a path reads left followed by right, a new arc is added for the merged token.
- Arcs labelled left are redirected to a new copy of their target state that has no arc labelled right.

Every word then corresponds to exactly one path, and the labels along that path are its encoding.

All arcs with the same label lead to the same state, so the transition table only needs one target per token and
each state's missing arcs. Tokens are numbered so that a gadget removes one contiguous interval of columns,
and each row is stored as interval boundaries. This takes megabytes where a dense table would take gigabytes.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

START = 0
NONE = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """Compiled BPE automaton. `target`, `column`, `length` and `shorter` are indexed by token; `gaps` by state.

    `shorter` maps a token to the longest token that is a proper prefix of it. A trie over base symbols finds the
    longest matching label at a position. `branches` holds its sorted (node, symbol) keys. For each key,
    `children` holds the child node and `longest` holds the longest label matched so far.
    """

    target: list[int]
    column: list[int]
    gaps: dict[int, array]
    length: list[int]
    shorter: list[int]
    branches: np.ndarray
    children: np.ndarray
    longest: np.ndarray

    def step(self, state: int, token: int) -> int:
        """Return the next state for `token`, or NONE if `state` has no such transition."""
        return (
            NONE
            if bisect_right(self.gaps[state], self.column[token]) & 1
            else self.target[token]
        )

    def _longest_labels(self, symbols: np.ndarray, offsets: np.ndarray) -> list[int]:
        """Find the longest label starting at each position, within word boundaries, by vectorized trie traversal."""
        labels = np.full(len(symbols), NONE)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        positions = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(positions):
            keys = nodes * len(self.target) + symbols[positions + depth]
            branch_indices = np.minimum(
                np.searchsorted(self.branches, keys), len(self.branches) - 1
            )
            matched = self.branches[branch_indices] == keys
            positions = positions[matched]
            branch_indices = branch_indices[matched]
            depth = depth + 1
            labels[positions] = self.longest[branch_indices]
            within_word = positions + depth < word_ends[positions]
            positions = positions[within_word]
            nodes = self.children[branch_indices[within_word]]
        return labels.tolist()

    def paths(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Encode concatenated words delimited by `offsets`, returning the path labels and their per-word offsets.

        Tries the longest label first and backtracks on dead ends. Each prefix also has a unique path,
        so no position is reached twice and the running time is linear in the word length.
        """
        target = self.target
        column = self.column
        gaps = self.gaps
        length = self.length
        shorter = self.shorter
        longest = self._longest_labels(symbols, offsets)
        labels = []
        label_offsets = [0]
        position = 0
        for word_end in offsets[1:].tolist():
            state_gaps = gaps[START]
            while position < word_end:
                token = longest[position]
                while state_gaps and bisect_right(state_gaps, column[token]) & 1:
                    while (token := shorter[token]) == NONE:
                        token = labels.pop()
                        position -= length[token]
                        state_gaps = gaps[
                            (
                                target[labels[-1]]
                                if len(labels) > label_offsets[-1]
                                else START
                            )
                        ]
                labels.append(token)
                position += length[token]
                state_gaps = gaps[target[token]]
            label_offsets.append(len(labels))
        return labels, label_offsets


class _AutomatonBuilder:
    """Incremental automaton builder. Gadget n creates state n and marks the label it removes.

    A copied state inherits the missing arcs of its source state. A merged token is missing wherever its left token
    was missing at merge time, so it inherits that token's marks. Both are linked lists of gadgets in descending order.
    """

    def __init__(self, symbols: Iterable[int], vocab_size: int):
        self.spelling = {symbol: (symbol,) for symbol in symbols}
        self.target = [START] * vocab_size
        self.mark = [START] * vocab_size
        self.copy_of, self.earlier_mark = [START], [START]

    def has_arc(self, state: int, token: int) -> bool:
        mark = self.mark[token]
        while state and mark and state != mark:
            if state > mark:
                state = self.copy_of[state]
            else:
                mark = self.earlier_mark[mark]
        return not (state and mark)

    def add(self, left: int, right: int, merged: int) -> None:
        """Add the gadget for a merge rule, unless earlier merges make the rule unreachable."""
        if (
            left not in self.spelling
            or right not in self.spelling
            or not self.has_arc(self.target[left], right)
        ):
            return
        gadget = len(self.copy_of)
        self.spelling[merged] = self.spelling[left] + self.spelling[right]
        self.target[merged] = self.target[right]
        self.copy_of.append(self.target[left])
        self.target[left] = gadget
        self.earlier_mark.append(self.mark[right])
        self.mark[right] = gadget
        self.mark[merged] = self.mark[left]

    def table(self) -> tuple[list[int], dict[int, array]]:
        """Return each token's column index and the intervals of missing columns for each reachable state."""
        gadgets = range(1, len(self.copy_of))
        subtree_size = [1] * len(self.copy_of)
        for gadget in reversed(gadgets):
            subtree_size[self.earlier_mark[gadget]] += subtree_size[gadget]
        first_column = [0] * len(subtree_size)
        next_column = [1] * len(subtree_size)
        for gadget in gadgets:
            first_column[gadget] = next_column[self.earlier_mark[gadget]]
            next_column[self.earlier_mark[gadget]] += subtree_size[gadget]
            next_column[gadget] = first_column[gadget] + 1
        rows = [array("H" if len(subtree_size) < 1 << 16 else "I")]
        for gadget in gadgets:
            rows.append(
                _add_interval(
                    rows[self.copy_of[gadget]],
                    first_column[gadget],
                    first_column[gadget] + subtree_size[gadget],
                )
            )
        return [first_column[mark] for mark in self.mark], {
            state: rows[state] for state in {START, *self.target}
        }


def _add_interval(boundaries: array, start: int, stop: int) -> array:
    """Return the union of [`start`, `stop`) and a set of intervals stored as sorted boundaries."""
    lo = bisect_left(boundaries, start)
    hi = bisect_right(boundaries, stop)
    new_boundaries = [
        boundary for boundary, index in ((start, lo), (stop, hi)) if index % 2 == 0
    ]
    return (
        boundaries[:lo] + array(boundaries.typecode, new_boundaries) + boundaries[hi:]
    )


def compile_merges(
    symbols: Iterable[int], merges: Sequence[tuple[int, int, int]], vocab_size: int
) -> TokenAutomaton:
    """Compile priority-ordered (left, right, merged) rules into an automaton over token ids below `vocab_size`."""
    first_merge_rank = {
        merged: rank for rank, (_, _, merged) in reversed(list(enumerate(merges)))
    }
    builder = _AutomatonBuilder(symbols, vocab_size)
    for rank, (left, right, merged) in enumerate(merges):
        if (
            max(first_merge_rank.get(left, NONE), first_merge_rank.get(right, NONE))
            >= rank
        ):
            raise ValueError(f"merge {rank} uses a token that only a later merge makes")
        builder.add(left, right, merged)

    length = [0] * vocab_size
    shorter = [NONE] * vocab_size
    branches = {}
    longest = [NONE]
    for token, token_symbols in sorted(
        builder.spelling.items(), key=lambda item: len(item[1])
    ):
        node = 0
        for symbol in token_symbols:
            parent = node
            node = branches.setdefault(node * vocab_size + symbol, len(longest))
            if node == len(longest):
                longest.append(longest[parent])
        length[token], shorter[token], longest[node] = (
            len(token_symbols),
            longest[node],
            token,
        )
    keys, children = map(np.array, zip(*sorted(branches.items()), strict=True))
    trie = keys, children, np.array(longest)[children]
    return TokenAutomaton(builder.target, *builder.table(), length, shorter, *trie)
