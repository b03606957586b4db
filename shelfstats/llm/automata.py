"""Probabilistic automata inferred from example strings by merging prefix-tree states.

Two states merge when their ways to go on, and to end, do not differ by more than chance
allows (Hoeffding's bound), and the same holds for all states that follow.
"""

from __future__ import annotations

import math

#: Share of every step that is spread evenly over all symbols, so that an unseen one costs the same after few examples as after many.
_SPREAD = 0.01
_SYMBOLS = 16


def _step_bits(count: int, arrived: int) -> float:
    return math.log2((1 - _SPREAD) * count / arrived + _SPREAD / _SYMBOLS if arrived else 1 / _SYMBOLS)


def _kind(char: str) -> str:
    """Characters of one kind count as one symbol: digits, a-f, g-z, A-F, G-Z; others stand for themselves."""
    if "0" <= char <= "9":
        return "0"
    if "a" <= char <= "z":
        return "a" if char <= "f" else "z"
    if "A" <= char <= "Z":
        return "A" if char <= "F" else "Z"
    return char


class Automaton:
    """Log-likelihoods of strings under the format that the examples share."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.arrived: list[int] = [0]
        self.ended: list[int] = [0]
        self.next: list[dict[str, list[int]]] = [{}]  # symbol: [state, count]
        for text in sorted(examples):
            at = 0
            self.arrived[0] += 1
            for char in map(_kind, text):
                if char not in self.next[at]:
                    self.next[at][char] = [len(self.next), 0]
                    self.next.append({})
                    self.arrived.append(0)
                    self.ended.append(0)
                step = self.next[at][char]
                step[1] += 1
                at = step[0]
                self.arrived[at] += 1
            self.ended[at] += 1
        self._slack = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.arrived[a], self.arrived[b]
            if not n or not m:
                continue
            most = self._slack * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ended[a] / n - self.ended[b] / m) > most:
                return False
            for char in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(char), self.next[b].get(char)
                if abs((x[1] / n if x else 0) - (y[1] / m if y else 0)) > most:
                    return False
                if x and y and x[0] != y[0]:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the states from ``a`` on."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.arrived[a] += self.arrived[b]
            self.ended[a] += self.ended[b]
            for char, (state, count) in self.next[b].items():
                if char in self.next[a]:
                    self.next[a][char][1] += count
                    pairs.append((self.next[a][char][0], state))
                else:
                    self.next[a][char] = [state, count]

    def _merge_states(self) -> None:
        kept = [0]
        border = [(0, char) for char in sorted(self.next[0])]
        while border:
            # The busiest state is judged first, as most is known about it.
            border.sort(key=lambda e: (self.arrived[self.next[e[0]][e[1]][0]], e))
            above, char = border.pop()
            state = self.next[above][char][0]
            for other in kept:
                if self._alike(other, state):
                    self.next[above][char][0] = other
                    self._fold(other, state)
                    break
            else:
                kept.append(state)
            known = set(kept)
            border = [(k, c) for k in kept for c in sorted(self.next[k]) if self.next[k][c][0] not in known]

    def score(self, text: str) -> float:
        """Mean log2 probability per character, the end included; unseen steps count a little."""
        at, total = 0, 0.0
        for char in map(_kind, text):
            step = self.next[at].get(char)
            total += _step_bits(step[1] if step else 0, self.arrived[at])
            at = step[0] if step else 0
        return (total + _step_bits(self.ended[at], self.arrived[at])) / (len(text) + 1)
