"""Probabilistic automata that describe the formats of credentials.

The labelled values of one kind form a prefix tree with counts. States whose
outgoing frequencies agree within a Hoeffding bound are merged, so the tree
folds into a small automaton with loops. The likelihood of a new string under
it tells how well the string follows the format.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

ALPHABET = 66  # characters a credential may hold, and its end
END = ""


class Format:
    """An automaton inferred from example strings."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.05):
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        self._slack = math.sqrt(0.5 * math.log(2 / confidence))
        for text in examples:
            self._insert(text)
        self._merge_states()

    def _insert(self, text: str) -> None:
        state = 0
        for c in text:
            self.counts[state][c] = self.counts[state].get(c, 0) + 1
            if c not in self.next[state]:
                self.next[state][c] = len(self.next)
                self.next.append({})
                self.counts.append({})
            state = self.next[state][c]
        self.counts[state][END] = self.counts[state].get(END, 0) + 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states, and what follows them, have frequencies that could be the same."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            x, y = self.counts[a], self.counts[b]
            n, m = sum(x.values()), sum(y.values())
            if not n or not m:
                continue
            bound = self._slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(x.get(c, 0) / n - y.get(c, 0) / m) > bound for c in {*x, *y}):
                return False
            todo += [(self.next[a][c], s) for c, s in self.next[b].items() if c in self.next[a] and self.next[a][c] != s]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a subtree's counts to the state that replaces its root."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            for c, n in self.counts[state].items():
                self.counts[into][c] = self.counts[into].get(c, 0) + n
            for c, s in self.next[state].items():
                if c in self.next[into]:
                    todo.append((self.next[into][c], s))
                else:
                    self.next[into][c] = s

    def _merge_states(self) -> None:
        settled, seen = [0], {0}
        k = 0
        while k < len(settled):
            state = settled[k]
            for c in sorted(self.next[state]):
                child = self.next[state][c]
                if child in seen:
                    continue
                same = next((s for s in settled if self._alike(s, child)), None)
                if same is None:
                    settled.append(child)
                    seen.add(child)
                else:
                    self.next[state][c] = same
                    self._fold(same, child)
            # A fold may have given this state new children.
            k += all(s in seen for s in self.next[state].values())

    def likelihood(self, text: str) -> float:
        """Mean log probability of each character and the end; unseen steps count as rare ones."""
        state, total = 0, 0.0
        for c in (*text, END):
            counts = self.counts[state] if state is not None else {}
            total += math.log((counts.get(c, 0) + 0.1) / (sum(counts.values()) + 0.1 * ALPHABET))
            state = self.next[state].get(c) if state is not None else None
        return total / (len(text) + 1)
