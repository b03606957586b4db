"""Token ids of whole texts by a BPE tokenizer of the ``tokenizers`` library.

Words repeat far more often than they are new, so texts are cut into short pieces, each
is encoded when a worker first meets it, and a text's ids are put together from its pieces'. Byte-level and
word-level BPE never merge across the point where white space follows other
characters, nor between letters, digits and marks where the tokenizer keeps these apart,
so the ids equal those of the whole text. Cutting and putting together run over whole Arrow
columns; only the distinct pieces of a run of texts are looked up one by one.
"""

from __future__ import annotations

import os
import re
import string
import struct
import sys
import types
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from .words import text_slices

# White space as Unicode defines it, beyond ASCII, in UTF-8.
_WIDE_WHITE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_WHITE, _LETTER, _DIGIT, _MARK, _APOSTROPHE, _OTHER = range(6)
_KEPT = 600_000
_LONGEST_KEPT = 200
_SLICE_BYTES = 4 << 20


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    for characters, kind in (("\t\n\v\f\r ", _WHITE), (string.ascii_letters, _LETTER), (string.digits, _DIGIT), (string.punctuation, _MARK), ("'", _APOSTROPHE)):
        kinds[list(characters.encode())] = kind
    return kinds


def _borders(kinds_apart: bool) -> np.ndarray:
    """Whether a piece ends between two neighbouring bytes, by 8 * the first one's kind + the second one's."""
    borders = np.zeros((8, 8), bool)
    if kinds_apart:
        borders[_LETTER:_OTHER, _LETTER:_OTHER] = ~np.eye(4, dtype=bool)
        borders[_MARK, _APOSTROPHE] = borders[_APOSTROPHE, _MARK] = False
        borders[_APOSTROPHE, _LETTER] = False  # as in "it's"
    borders[_LETTER:, _WHITE] = True
    return borders.ravel()


_KINDS = _byte_kinds()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _piece_starts(data: np.ndarray, offsets: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """First byte of every piece of the texts that begin at ``offsets`` in the UTF-8 bytes ``data``."""
    kinds = _KINDS[data]
    accented = np.flatnonzero(data == 0xC3)  # À to ÿ, of which two are signs
    accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]
    kinds[accented] = kinds[accented + 1] = _LETTER
    for white in _WIDE_WHITE.finditer(data):
        kinds[white.start() : white.end()] = _WHITE
    first = np.empty(len(data) + 1, bool)
    first[1:-1] = borders[kinds[:-1] * np.uint8(8) + kinds[1:]]
    first[offsets] = True
    lines = np.flatnonzero(data[:-1] == ord("\n"))
    first[lines[first[lines] & (kinds[lines + 1] != _WHITE)] + 1] = True  # a single line break stands by itself
    return np.flatnonzero(first[:-1])


def _worker_state(path: str) -> dict:
    # Functions reach the workers by value, so this module's own globals end with each task.
    name = "shelfstats_token_cache"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__.setdefault(path, {})


class _Pieces(dict):
    """Ids of pieces, encoded when first asked for.

    Pieces of plain letters need no search for borders: they are spelt as the tokenizer's own first steps
    would spell them and go straight to its model.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True

        def spelt(text: str) -> list[str]:
            normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

        self.encode, self.model, self.older = tokenizer.encode, tokenizer.model, {}
        self.letters = {ord(c): "".join(spelt(c)) for c in map(chr, range(256)) if _LETTERS.fullmatch(c)}
        self.space = spelt(" a")[0][: -len(self.letters[ord("a")])]
        same, small = (all(self.letters[ord(c)] == change(c) for c in string.ascii_letters) for change in (str, str.lower))
        self.ascii = str if same else str.lower if small else lambda letters: letters.translate(self.letters)
        apart = ["aÉ", "1", ".", "a", ".", "1", "a", "'b", "1", "'b"]
        self.plain = spelt("aÉ") == ["".join(self.letters[ord(c)] for c in "aÉ")] and spelt("".join(apart)) == [s for a in apart for s in spelt(a)]
        self.borders = _borders(self.plain)

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self._encoded(piece)
        if len(piece) <= _LONGEST_KEPT:
            if len(self) >= _KEPT // 2:
                self.older = dict(self)  # pieces that come again move back, the others go the next time
                self.clear()
            self[piece] = ids
        return ids

    def _encoded(self, piece: str) -> bytes:
        bare = piece[1:] if piece[:1] == " " else piece
        if self.plain and _LETTERS.fullmatch(bare):
            text = self.ascii(bare) if bare.isascii() else bare.translate(self.letters)
            tokens = self.model.tokenize(text if bare is piece else self.space + text)
            return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return np.array(self.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()


class TextEncoder:
    """Encodes texts with one tokenizer file; strings of special tokens count as ordinary text."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, texts: Iterable[str] | pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        state = _worker_state(self.path)
        if not state:
            state["pieces"] = _Pieces(self.path)
        known = state["pieces"]
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        for _, _, data, offsets in text_slices(column, _SLICE_BYTES):
            starts = _piece_starts(data, offsets, known.borders)
            ends = pa.py_buffer(np.append(starts, len(data)))
            pieces = pa.LargeStringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode()
            distinct = pa.array(list(map(known.__getitem__, pieces.dictionary.to_numpy(zero_copy_only=False))), pa.large_binary())
            _, places, ids = distinct.take(pieces.indices).buffers()
            places = np.frombuffer(places, np.int64)[np.searchsorted(starts, offsets)].tolist()
            ids = memoryview(ids or b"")
            for a, b in zip(places[:-1], places[1:]):
                yield bytes(ids[a:b])
