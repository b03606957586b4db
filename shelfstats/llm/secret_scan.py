"""Find credentials in texts: by known patterns, and by formats learned from what these find.

Credentials that the patterns find, labelled by kind, teach one probabilistic automaton per kind;
ordinary long words teach another. Any other long word of letters and digits that fits a
credential's format far better than that of words is reported as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .automata import Automaton

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_HINTS = ("passw", "secret", "token", "api")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")
_SPAN = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("score", "double")


def pattern_spans(text: str) -> tuple[list[tuple[int, int, int, str]], list[tuple[int, str]]]:
    """Start, kind number, end and value of each pattern's matches; and start and text of other long words."""
    found, others = [], []
    lower = text.lower()
    if any(hint in lower for hint in _HINTS):
        found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    covered, k = [(start, end) for start, _, end, _ in found], 0
    for m in _LONG.finditer(text):  # holds every match of the two other patterns
        word, at = m[0], m.start()
        inner = [(at + k.start(), kind, at + k.end(), k[0]) for kind, p in ((1, _ACCESS), (2, _HEX)) for k in p.finditer(word)]
        found += inner
        while k < len(covered) and covered[k][1] <= at:  # both lie in the order of the text
            k += 1
        if not inner and not (k < len(covered) and covered[k][0] < m.end()):
            others.append((at, word))
    return sorted(found), others


@dataclass
class SecretFormats:
    """Automata of credentials by kind and of ordinary words, and the least advantage that counts for each kind."""

    credentials: dict[str, Automaton]
    words: Automaton
    least: dict[str, float]

    @classmethod
    def learn(cls, credentials: dict[str, list[str]], words: list[str]) -> SecretFormats:
        """Automata of all examples; what counts is told by one half of them under automata of the other half.

        A kind's least advantage lies halfway between what 98 % of its own credentials reach and what 99 % of
        the ordinary words stay below. It is never under the latter, nor under half a bit per character.
        """
        kinds = sorted(credentials)
        half = cls({kind: Automaton(credentials[kind][::2]) for kind in kinds}, Automaton(words[::2]), {})
        own = {kind: sorted(half.advantages(v)[kind] for v in credentials[kind][1::2] or credentials[kind]) for kind in kinds}
        others = [half.advantages(w) for w in words[1::2]]
        least = {}
        for kind in kinds:
            usual = sorted(a[kind] for a in others) or [0.5]
            low, high = own[kind][len(own[kind]) // 50], usual[len(usual) * 99 // 100]
            least[kind] = max(0.5, high, (low + high) / 2)
        return cls({kind: Automaton(credentials[kind]) for kind in kinds}, Automaton(words), least)

    def advantages(self, text: str) -> dict[str, float]:
        """By kind, how much better the text fits credentials than ordinary words, in bits per character.

        Both may be written in capitals: such a text counts as it fits best, in capitals or in small letters.
        """
        forms = [text, text.lower()] if text.isupper() else [text]
        usual = max(map(self.words.score, forms))
        return {kind: max(map(a.score, forms)) - usual for kind, a in self.credentials.items()}

    def advantage(self, text: str) -> float:
        return max(self.advantages(text).values(), default=-1e9)

    def fit(self, text: str) -> float | None:
        """The highest advantage that counts, if any."""
        return max((a for kind, a in self.advantages(text).items() if a >= self.least[kind]), default=None)


def learn_formats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_docs: int = 20_000, max_examples: int = 1000) -> SecretFormats:
    """Learn from the values found in about ``max_docs`` documents, chosen by the hash of their id.

    Each kind gives at most ``max_examples`` distinct values. Ordinary are long words without digits or
    without letters: others may be the very credentials that no pattern covers.
    """
    share = min(1.0, max_docs / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64(F.col(f"`{id_col}`")), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    texts = docs.where(chosen).select(F.col(f"`{text_col}`").alias("text")).limit(2 * max_docs)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text in batch.column(0):
                found, others = pattern_spans(text.as_py() or "")
                rows.update((KINDS[kind], value) for _, kind, _, value in found)
                rows.update(("word", word) for _, word in others if not _MIXED.match(word))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (list(zip(*rows)) or [(), ()])], ["kind", "value"])

    rows = texts.mapInArrow(examples, "kind string, value string").distinct().withColumn("hash", F.xxhash64("value")).toArrow()
    found: dict[str, list[str]] = {}
    for _, kind, value in sorted(zip(*(rows[c].to_pylist() for c in ("hash", "kind", "value")))):
        values = found.setdefault(kind, [])
        if len(values) < max_examples:
            values.append(value)
    words = found.pop("word", [])
    return SecretFormats.learn(found, words)


def scan_secrets(docs: DataFrame, formats: SecretFormats, text_col: str = "text") -> DataFrame:
    """Whole rows as ``document`` with their ``spans``: kind, start, end (exclusive) and score, by start.

    Places count characters. Kinds are ``assign`` (a value given to a password, token or key),
    ``access`` (cloud access keys), ``hex`` (long hexadecimal strings) and ``format`` (other words that fit a
    learned format). The score is the advantage of a credential's format over ordinary words, in bits per
    character. Missing and empty texts have no spans; each row is read by itself.
    """
    schema = docs.select(F.struct("*").alias("document")).schema.add("spans", T.ArrayType(_SPAN))
    place = docs.columns.index(text_col)
    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float | None] = {}
        for batch in batches:
            spans = []
            for text in batch.column(0).flatten()[place]:
                found, others = pattern_spans(text.as_py() or "")
                rows = [(start, kind, end, formats.advantage(value)) for start, kind, end, value in found]
                for start, word in others:
                    if not _MIXED.match(word):
                        continue
                    if word not in known:
                        if len(known) > 100_000:
                            known.clear()
                        known[word] = formats.fit(word)
                    if known[word] is not None:
                        rows.append((start, len(KINDS) - 1, start + len(word), known[word]))
                spans.append([{"kind": KINDS[kind], "start": start, "end": end, "score": score} for start, kind, end, score in sorted(rows)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind_type)], ["document", "spans"])

    return docs.select(F.struct("*").alias("document")).mapInArrow(scan, schema)
