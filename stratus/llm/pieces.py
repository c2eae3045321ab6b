"""The pieces into which a byte-level BPE tokenizer splits texts before merging.

Tokens never span two pieces, and a corpus repeats its pieces, so an encoder
needs to see each distinct piece once per worker.  The split follows the public
pattern of byte-level BPE vocabularies: English contractions; runs of letters,
of digits or of other signs, each with one space before it; and white space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import pre_tokenizers

from stratus.llm.text_arrays import slices, span_hashes

_SIGN, _LETTER, _DIGIT, _SPACE, _UNSET = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Distinct pieces that a worker remembers; beyond it, it starts afresh.
REMEMBERED_PIECES = 3 << 17


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    return np.full(0x110000, _UNSET, np.uint8)


def _class_of(char: str) -> int:
    kind = unicodedata.category(char)
    if kind == "Cn":  # newer than Python's tables: ask the library, whose tables may know it
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        return next((c for c, other in ((_LETTER, "a"), (_DIGIT, "1")) if len(split(other + char)) == 1), _SIGN)
    if kind[0] in "LN":
        return _LETTER if kind[0] == "L" else _DIGIT
    return _SPACE if char.isspace() and not "\x1c" <= char <= "\x1f" else _SIGN


def _char_classes(codes: np.ndarray) -> np.ndarray:
    table = _classes()
    found = table[codes]
    if (found == _UNSET).any():
        for code in np.unique(codes[found == _UNSET]).tolist():
            table[code] = _class_of(chr(code))
        found = table[codes]
    return found


def split_pieces(data: np.ndarray, offsets: np.ndarray, special: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """First byte of each piece and, for each text, the index of its first piece (with the end of the last).

    Each occurrence of ``special`` is a piece of its own and splits the text.
    """
    raw = data.tobytes()
    codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    opens = np.zeros(len(codes) + 1, bool)  # a text, or what follows a special token, begins here
    opens[np.searchsorted(lead, offsets)] = True
    marks = []
    at = raw.find(special) if special else -1
    while at >= 0:
        begin, end = np.searchsorted(lead, [at, at + len(special)])
        text_end = offsets[np.searchsorted(offsets, at, "right")]
        if at + len(special) <= text_end:
            marks.append((int(begin), int(end)))
            opens[[begin, end]] = True
            at = raw.find(special, at + len(special))
        else:
            at = raw.find(special, at + 1)

    kind = _char_classes(codes)
    space, blank = kind == _SPACE, codes == 32
    begins = opens[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    # one blank goes with the run after it; other white space before a run stands alone
    joined = np.zeros(len(codes), bool)
    joined[1:] = blank[:-1] & ~space[1:] & ~opens[1:-1]
    begins &= ~joined
    begins[:-1] |= space[:-1] & ~space[1:] & ~opens[1:-1]

    quotes = np.flatnonzero((codes[:-1] == 39) & begins[:-1] & (kind[1:] == _LETTER) & ~opens[1:-1])
    if len(quotes):
        padded = np.concatenate([codes, np.zeros(2, np.uint32)])
        ends = opens.copy()
        ends = np.concatenate([ends, np.ones(2, bool)])
        for tail in _CONTRACTIONS:
            hit = padded[quotes + 1] == ord(tail[0])
            if len(tail) == 2:
                hit &= (padded[quotes + 2] == ord(tail[1])) & ~ends[quotes + 2]
            after = quotes[hit] + 1 + len(tail)
            begins[quotes[hit] + 1] = False
            begins[after[after < len(begins)]] = True
    for begin, end in marks:
        begins[begin + 1 : end] = False
    start = lead[begins]
    return start, np.searchsorted(start, offsets)


class PieceIds:
    """Ids of pieces, encoding each distinct piece once.

    ``encode`` gives a list of ids for each of a list of byte strings.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], special: bytes = b""):
        self.encode, self.special = encode, special
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        found = self.encode(pieces)
        size = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((x for own in found for x in own), np.uint32, int(size.sum()))
        at = np.cumsum(size) - size + len(self.pool)
        place = np.searchsorted(self.known, hashes)  # both are sorted
        self.known = np.insert(self.known, place, hashes)
        self.at, self.size = np.insert(self.at, place, at), np.insert(self.size, place, size)
        self.pool = np.concatenate([self.pool, ids])

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.known, hashes)
        place[place == len(self.known)] = 0
        return place

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        out = []
        for a, b in slices(offsets):
            part, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            start, first = split_pieces(part, cuts, self.special)
            if not len(start):
                out += [np.zeros(0, np.uint32)] * (b - a)
                continue
            end = np.append(start[1:], len(part))
            distinct, example, which = np.unique(
                span_hashes(part, start, end, fold_case=False), return_index=True, return_inverse=True
            )
            missing = np.ones(len(distinct), bool)
            if len(self.known):
                missing = self.known[self._places(distinct)] != distinct
            if missing.any():
                if len(self.known) + missing.sum() > REMEMBERED_PIECES:
                    self._forget()
                    missing[:] = True
                raw, chosen = part.tobytes(), example[missing]
                self._learn(distinct[missing], [raw[x:y] for x, y in zip(start[chosen].tolist(), end[chosen].tolist())])
            place = self._places(distinct)[which]
            size = self.size[place]
            total = np.cumsum(size)
            ids = self.pool[np.repeat(self.at[place] - total + size, size) + np.arange(total[-1])]
            cut = np.concatenate([[0], total])[first]
            out += [ids[x:y] for x, y in zip(cut[:-1].tolist(), cut[1:].tolist())]
        return out
