"""Words of Arrow text columns as numpy arrays, hashed without Python strings.

A text column's UTF-8 bytes are read in place.  A word is a maximal run of
bytes of a word class; its hash is made of two polynomials over its bytes modulo
a prime, taken from running sums over the slice, so the cost is a few array passes
whatever the number of words.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 18

#: The prime 2**31 - 1, and two random bases.  Modulo a power of two some strings would have equal
#: hashes whatever the base; modulo a prime two given words of n bytes do for at most n bases each.
_PRIME = np.uint64((1 << 31) - 1)
_BASES = (1_318_507_877, 1_745_236_913)


class Words(NamedTuple):
    """Words of consecutive texts, in reading order."""

    text: np.ndarray  # index of the text that holds the word
    start: np.ndarray  # first byte
    end: np.ndarray  # byte after the last
    hash: np.ndarray  # uint64, equal for equal words, by default whatever the case of ASCII letters
    first: np.ndarray  # for each text and one past the last: index of its first word


def _ascii_class(members: bytes, others: bool) -> np.ndarray:
    table = np.full(256, others)
    table[list(members)] = not others
    return table


#: Everything but space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = _ascii_class(b" \t\n\v\f\r", True)
#: Digits, letters and all characters outside ASCII.
ALPHANUMERIC = _ascii_class(bytes(c for c in range(128) if not chr(c).isalnum()), True)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random number for each byte; with ``fold_case``, ASCII capitals have that of their small letter."""
    values = np.random.default_rng(20240101).integers(1, int(_PRIME), 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2**bits powers of a number, modulo the prime."""
    out = np.ones(1 << bits, np.uint64)
    for k in range(bits):
        out[1 << k : 2 << k] = out[: 1 << k] * np.uint64(pow(base, 1 << k, int(_PRIME))) % _PRIME
    return out.astype(np.uint32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads uint64 values; one-to-one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, equal for equal bytes wherever they stand."""
    bits = max(SLICE_BYTES.bit_length(), int(len(data)).bit_length())
    values, out = _byte_values(fold_case)[data], np.zeros(len(start), np.uint64)
    total, terms, high = np.zeros(len(data) + 1, np.uint64), np.empty_like(values), np.empty_like(values)
    for base in _BASES:
        np.multiply(values, _powers(base, bits)[: len(data)], out=terms)
        np.right_shift(terms, np.uint64(31), out=high)
        terms &= _PRIME
        terms += high
        np.cumsum(terms, out=total[1:])
        own = total[end] - total[start]
        own %= _PRIME
        own *= _powers(pow(base, -1, int(_PRIME)), bits)[start]
        own %= _PRIME
        out <<= np.uint64(31)
        out |= own
    return mix(out)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text, with the end of the last."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # an empty column has no chunk to combine
        column = pa.array([], pa.large_string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of at most ``limit`` bytes, or of one longer text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, min(to, n)
        at = to


def words(data: np.ndarray, offsets: np.ndarray, word_class: np.ndarray = SPACED, fold_case: bool = True) -> Words:
    """All words of the texts at ``offsets`` of ``data``; no word spans two texts.

    Without ``fold_case``, words that differ in case have different hashes.
    """
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_class[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(text, start, end, span_hashes(data, start, end, fold_case), first)
