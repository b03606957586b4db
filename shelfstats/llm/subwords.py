"""Ways to cut words into the pieces of a unigram vocabulary.

A vocabulary comes from a ``sentencepiece`` model file: its pieces and their scores. No piece
crosses from one word into the next, so words can be treated one by one and remembered.
A character without a piece of its own counts as its bytes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

SPACE = chr(0x2581)  # stands for a space inside pieces
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass
class Vocabulary:
    """Pieces with their numbers and scores; unknown characters score ten less than any piece."""

    pieces: dict[str, tuple[int, float]]
    size: int
    byte_ids: list[int]
    _automaton: object = field(default=None, repr=False, compare=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [k for k in range(size) if model.is_unknown(k) or model.is_control(k) or model.is_byte(k) or model.is_unused(k)]
        pieces = {model.id_to_piece(k): (k, model.get_score(k)) for k in set(range(size)).difference(special)}
        return cls(pieces, size, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def matches(self, word: str) -> Iterator[tuple[int, tuple[int, int, float]]]:
        """Each piece in ``word``: last place, then length, number and score; by last place, the longest first."""
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for piece, (k, score) in self.pieces.items():
                self._automaton.add_word(piece, (len(piece), k, score))
            self._automaton.make_automaton()
            self._unknown = min(score for _, score in self.pieces.values()) - 10
        return self._automaton.iter(word)

    def count(self, word: str) -> int:
        """Pieces on the best path; of equal paths, the one whose last piece is longest, as the tokenizer has it."""
        best, counts = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        done = 0
        for last, (length, _, score) in self.matches(word):
            while done < last:  # places that no single-character piece has reached
                done += 1
                self._fall_back(word, done, best, counts)
            score += best[last + 1 - length]
            if score > best[last + 1]:
                best[last + 1], counts[last + 1] = score, counts[last + 1 - length] + 1
        while done < len(word):
            done += 1
            self._fall_back(word, done, best, counts)
        return counts[-1]

    def _fall_back(self, word: str, end: int, best: list[float], counts: list[int]) -> None:
        if word[end - 1] not in self.pieces and best[end - 1] + self._unknown > best[end]:
            best[end] = best[end - 1] + self._unknown
            counts[end] = counts[end - 1] + len(word[end - 1].encode())

    def best_pieces(self, word: str) -> list[int]:
        """Numbers of the pieces on the best path, last piece first."""
        best, came = [0.0] + [-math.inf] * len(word), [(0, 0)] * (len(word) + 1)
        found = list(self.matches(word))
        at = 0
        for end in range(1, len(word) + 1):
            while at < len(found) and found[at][0] == end - 1:
                length, k, score = found[at][1]
                if best[end - length] + score > best[end]:
                    best[end], came[end] = best[end - length] + score, (length, k)
                at += 1
            if word[end - 1] not in self.pieces and best[end - 1] + self._unknown > best[end]:
                best[end], came[end] = best[end - 1] + self._unknown, (1, -1)
        pieces, end = [], len(word)
        while end:
            length, k = came[end]
            pieces += [k] if k >= 0 else [self.byte_ids[b] for b in word[end - 1].encode()]
            end -= length
        return pieces

    def log_likelihood(self, word: str, logs: list[float]) -> float:
        """Natural log of the word's probability over all ways to cut it, with piece log-probabilities ``logs``."""
        total = [0.0] + [-math.inf] * len(word)
        found = list(self.matches(word))
        at = 0
        for end in range(1, len(word) + 1):
            terms = []
            while at < len(found) and found[at][0] == end - 1:
                length, k, _ = found[at][1]
                terms.append(total[end - length] + logs[k])
                at += 1
            if word[end - 1] not in self.pieces:
                terms.append(total[end - 1] + sum(logs[self.byte_ids[b]] for b in word[end - 1].encode()))
            top = max(terms)
            total[end] = top if len(terms) == 1 else top + math.log(sum([math.exp(t - top) for t in terms]))
        return total[-1]


def chunks(text: str) -> list[str]:
    """A text as the tokenizer sees it, cut before each run of spaces; a space goes before the first word."""
    return _CHUNKS.findall(SPACE + text.replace(" ", SPACE)) if text else []
