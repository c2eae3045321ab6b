"""Personal data in texts: fixed patterns, and a skip-chain conditional random field for what they miss.

The patterns find e-mail and network addresses, card numbers and telephone
numbers.  The field labels the words that hold a digit or an ``@``.  Its evidence
is the patterns' finds and each word's shape; words that stand side by side and
words that repeat anywhere in a document share potentials, so that a number found
in one place is recognised in another where its surroundings don't fit a pattern.
All places of a repeated word are tied to one shared node, so that evidence takes two
steps whatever the distance.  Words count as equal without the punctuation around
them, and long numbers by their digits alone, also where spaces part them.  Beliefs are passed along both kinds of ties until they
settle.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import bound_batches, return_memory
from stratus.llm.text_arrays import mix, slices, span_hashes, utf8, words

KINDS = ("email", "ip", "card", "phone")
#: About so many texts teach the field its potentials; it knows the most frequent shapes.
TRAINING_TEXTS = 20_000
SHAPES = 5_000
#: A word without a pattern is reported from this belief on.
SURE = 0.95
#: Messages have settled when none changes by more than this.
TOLERANCE = 1e-3
#: Numbers of so many digits are compared by their digits alone.
LONG_NUMBER, LONGEST_NUMBER = 7, 19

# Each pattern begins only where a leftmost match can, so that long runs are read once.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGITS = str.maketrans("", "", " -().+")
_AROUND = np.isin(np.arange(256), list(b"()[]{}<>\"'`,;:.!?*_|/\\=-"))
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _passes_luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def _local_begin(text: str, at: int, floor: int) -> int:
    """Where the run of local-part characters before the ``@`` at ``at`` begins, not before ``floor``."""
    step = 64
    while True:
        low = max(floor, at - step)
        begin = low + len(text[low:at].rstrip(_LOCAL))
        if begin > low or low == floor:
            return begin
        step *= 4


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of each pattern's finds, in the order of the kinds and then of the text."""
    out = []
    at, free = text.find("@"), 0
    while at >= 0:
        begin, domain = _local_begin(text, at, free), _DOMAIN.match(text, at + 1)
        if begin < at and domain:
            free = domain.end()
            out.append((0, begin, free))
        at = text.find("@", max(free, at + 1))
    if "." in text:
        for m in _IP.finditer(text):
            if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m.groups()):
                out.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].translate(_NO_DIGITS)
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                out.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(m[0].translate(_NO_DIGITS)) <= 15:
                out.append((3, m.start(), m.end()))
    return out


@dataclass
class _Nodes:
    """Words that may be personal data, of several texts, in reading order; places count characters."""

    text: np.ndarray
    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    shape: list[str]
    label: np.ndarray  # 0: no pattern; else the kind's number and 1
    near: np.ndarray  # nodes followed by the next node as the next word
    far: tuple[np.ndarray, np.ndarray]  # nodes of repeated words, and the number of the word's shared node

    def shared_labels(self) -> tuple[np.ndarray, np.ndarray]:
        """For each shared node the least and the greatest label among its places."""
        node, shared = self.far
        most = np.zeros(shared.max(initial=-1) + 1, np.int64)
        least = np.full(len(most), len(KINDS))
        np.maximum.at(most, shared, self.label[node])
        np.minimum.at(least, shared, self.label[node])
        return least, most


def _shape(word: str) -> str:
    """Signs as they are, a digit run by its length and a letter run as one letter."""
    return re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", re.sub(r"[^\W\d_]+", "a", word))[:40]


def _forms(data: np.ndarray, start: np.ndarray, end: np.ndarray, digits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each word, equal for words that differ in case, in punctuation around them or, for long numbers, in separators.

    The words' digits are those from ``a`` to ``b`` of ``digits``.
    """
    place = np.arange(len(data))
    core = ~_AROUND[data]
    last = np.maximum.accumulate(np.where(core, place, -1))
    first = np.minimum.accumulate(np.where(core, place, len(data))[::-1])[::-1]
    form = span_hashes(data, first[start], last[end - 1] + 1)
    ats = np.concatenate([[0], np.cumsum(data == 64)])
    return np.where((b - a >= LONG_NUMBER) & (ats[end] == ats[start]), _number(digits, a, b), form)


def _number(digits: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(span_hashes(digits, a, b) + np.uint64(1))


def _parted_numbers(
    text: np.ndarray, word: np.ndarray, plain: np.ndarray, label: np.ndarray, digits: np.ndarray, a: np.ndarray, b: np.ndarray,
    own: np.ndarray, found: list[tuple[int, int, int, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and keys of numbers that take several words and have the digits of a find elsewhere in the text.

    ``found`` has the text, the nodes and the digits of each find, ``own`` the nodes' own keys.
    """
    t, i, j, x, y = np.array(found, np.int64).reshape(-1, 5).T
    key = mix(_number(digits, x, y) ^ mix(t.astype(np.uint64)))
    at = np.flatnonzero(np.isin(text, t) & plain)
    nodes, keys, k = [], [], 0
    while len(at := at[at + k + 1 < len(text)]):
        k += 1
        at = at[plain[at + k] & (text[at + k] == text[at]) & (word[at + k] == word[at] + k) & (b[at + k] - a[at] <= LONGEST_NUMBER)]
        number = mix(_number(digits, a[at], b[at + k]) ^ mix(text[at].astype(np.uint64)))
        silent = np.array([(label[at + m] == 0) for m in range(k + 1)]).any(axis=0)
        same = silent & np.isin(number, key)
        for m in range(k + 1):
            nodes.append(at[same] + m)
            keys.append(number[same])
    # the finds themselves join in where another place has their digits
    met = np.flatnonzero(np.isin(key, np.concatenate([own[label == 0], *keys])))
    size = (j - i)[met]
    nodes.append(np.repeat(i[met] - np.cumsum(size) + size, size) + np.arange(size.sum()))
    keys.append(np.repeat(key[met], size))
    return np.concatenate(nodes), np.concatenate(keys)


def _shared(node: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes whose key others have too, and a number for each such key."""
    order = np.lexsort((node, key))
    node, key = node[order], key[order]
    new = np.append(True, (node[1:] != node[:-1]) | (key[1:] != key[:-1]))[: len(node)]
    node, key = node[new], key[new]
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    repeated = count[group] > 1
    return node[repeated], np.unique(group[repeated], return_inverse=True)[1]


def _read(data: np.ndarray, offsets: np.ndarray) -> tuple[_Nodes, list[list[tuple[int, int, int]]]]:
    """The nodes and the patterns' finds of the texts at ``offsets``."""
    found = words(data, offsets)
    is_digit = (data >= 48) & (data <= 57)
    marked = np.concatenate([[0], np.cumsum(is_digit | (data == 64))])
    at = np.flatnonzero(marked[found.end] > marked[found.start])
    text = found.text[at]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    base = chars[offsets]
    start, end = chars[found.start[at]] - base[text], chars[found.end[at]] - base[text]

    digits, before = data[is_digit], np.concatenate([[0], np.cumsum(is_digit)])
    digit_chars = chars[np.flatnonzero(is_digit)]
    numbers: list[tuple[int, int, int, int, int]] = []

    spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(offsets) - 1)]
    label = np.zeros(len(at), np.int64)
    raw = data.tobytes()
    first = np.searchsorted(text, np.arange(len(offsets)))
    for t in np.unique(text).tolist():  # other texts have neither a digit nor an @
        spans[t] = pattern_spans(raw[offsets[t] : offsets[t + 1]].decode())
        a, b = first[t], first[t + 1]
        for kind, x, y in spans[t]:
            i, j = np.searchsorted(end[a:b], x, "right"), np.searchsorted(start[a:b], y)
            label[a + i : a + j] = kind + 1
            if KINDS[kind] in ("card", "phone"):
                numbers.append((t, a + i, a + j, *np.searchsorted(digit_chars, (base[t] + x, base[t] + y))))
    shape = [_shape(raw[x:y].decode()) for x, y in zip(found.start[at].tolist(), found.end[at].tolist())]
    near = np.flatnonzero((at[1:] == at[:-1] + 1) & (text[1:] == text[:-1]))
    a, b = before[found.start[at]], before[found.end[at]]
    node, key = np.arange(len(at)), mix(_forms(data, found.start[at], found.end[at], digits, a, b) ^ mix(text.astype(np.uint64)))
    if numbers:
        plain = marked[found.end[at]] - marked[found.start[at]] == b - a  # without an @
        more = _parted_numbers(text, at, plain, label, digits, a, b, key, numbers)
        node, key = np.concatenate([node, more[0]]), np.concatenate([key, more[1]])
    far = _shared(node, key)
    return _Nodes(text, at, start, end, shape, label, near, far), spans


@dataclass
class Field:
    """Log potentials: of labels by shape (the last row for unknown ones), of pairs of labels, and of a repeated word's kind."""

    shapes: dict[str, int]
    alone: np.ndarray
    near: np.ndarray
    far: np.ndarray
    repeated: np.ndarray

    def beliefs(self, nodes: _Nodes) -> np.ndarray:
        """The probability of each label for each node, by loopy message passing."""
        own = self.alone[[self.shapes.get(s, len(self.shapes)) for s in nodes.shape]].reshape(-1, len(KINDS) + 1)
        sure = nodes.label > 0
        own = np.where(sure[:, None], np.where(np.arange(len(KINDS) + 1) == nodes.label[:, None], 0.0, -30.0), own)
        total = self._settled(nodes, own)[: len(own)]
        total = np.exp(total - total.max(axis=1, keepdims=True)) if len(total) else total
        return total / total.sum(axis=1, keepdims=True)

    def _settled(self, nodes: _Nodes, own: np.ndarray) -> np.ndarray:
        """Log beliefs of the nodes and then of the shared nodes, once no message changes any more."""
        (node, shared), near = nodes.far, nodes.near
        total = np.vstack([own, np.tile(self.repeated, (shared.max(initial=-1) + 1, 1))])
        shared = shared + len(own)
        source, target = np.concatenate([near, near + 1, node, shared]), np.concatenate([near + 1, near, shared, node])
        n, m = len(near), len(node)
        back = np.concatenate([np.arange(n, 2 * n), np.arange(n), 2 * n + np.arange(m, 2 * m), 2 * n + np.arange(m)])
        # places without a find say the same thing again and again, so together they count as one
        silent = nodes.label[node] == 0
        weight = np.ones((len(source), 1))
        weight[2 * n : 2 * n + m][silent, 0] = 1 / np.bincount(shared[silent], minlength=len(total))[shared[silent]]
        near_tie, far_tie = np.exp(self.near), np.exp(self.far)

        message = np.zeros((len(source), own.shape[1]))
        active, step, rounds = np.arange(len(source)), 1.0, 0
        longest_path = np.bincount(nodes.text).max(initial=0) + 2
        while len(active):
            given = total[source[active]] - weight[back[active]] * message[back[active]]
            given = np.exp(given - given.max(axis=1, keepdims=True))
            cut = np.searchsorted(active, 2 * n)
            new = np.log(np.vstack([given[:cut] @ near_tie, given[cut:] @ far_tie]))
            change = step * (new - new.max(axis=1, keepdims=True) - message[active])
            message[active] += change
            np.add.at(total, target[active], weight[active] * change)
            moved = np.zeros(len(total), bool)
            moved[target[active[np.abs(change).max(axis=1) > TOLERANCE]]] = True
            active = np.flatnonzero(moved[source])
            rounds += 1
            if rounds > longest_path:  # all evidence has arrived everywhere; smaller steps end a swing in a loop
                step *= 0.9
        return total

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int, bool]]]:
        """``(kind, start, end, by a pattern)`` for each text, in the order of the kinds and then of the text."""
        nodes, patterns = _read(data, offsets)
        out = [[(*span, True) for span in own] for own in patterns]
        belief = self.beliefs(nodes)
        label = np.where(belief.max(axis=1, initial=0) >= SURE, belief.argmax(axis=1), 0) if len(belief) else nodes.label
        extra = np.flatnonzero((label > 0) & (nodes.label == 0))
        last = -2
        for i in extra.tolist():
            own = out[nodes.text[i]]
            # only telephone numbers take several words
            if last == i - 1 and KINDS[label[i] - 1] == "phone" and label[i] == label[last] and nodes.text[i] == nodes.text[last] and nodes.word[i] == nodes.word[last] + 1:
                own[-1] = (*own[-1][:2], int(nodes.end[i]), False)
            else:
                own.append((int(label[i]) - 1, int(nodes.start[i]), int(nodes.end[i]), False))
            last = i
        for t in set(nodes.text[extra].tolist()):
            out[t].sort()
        return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        seen: Counter = Counter()
        for a, b in slices(offsets):
            nodes, _ = _read(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            label = nodes.label
            seen.update(("alone", s, k) for s, k in zip(nodes.shape, label.tolist()))
            seen.update(("near", str(x), y) for x, y in zip(label[nodes.near].tolist(), label[nodes.near + 1].tolist()))
            # each repeated word counts once, however many of its places the patterns miss
            seen.update(("far", str(x), y) for x, y in zip(*(side.tolist() for side in nodes.shared_labels())))
        rows = [(*key, n) for key, n in seen.items()]
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())],
            ["part", "given", "label", "n"],
        )


def _ties(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of how much more often two labels meet than by chance, symmetric and even without evidence, and of each label's share."""
    size = len(KINDS) + 1
    counts = np.zeros((size, size))
    counts[rows["given"].astype(int), rows["label"]] = rows["n"]
    counts = counts + counts.T + np.eye(size) + 0.1
    alone = counts.sum(axis=1) / counts.sum()
    return np.log(counts / counts.sum() / np.outer(alone, alone)), np.log(alone)


def learn_field(docs: DataFrame, text_col: str = "text") -> Field:
    """Potentials learned from the patterns' own finds in about ``TRAINING_TEXTS`` texts, drawn by hash."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    count = texts.count()
    if count > TRAINING_TEXTS:
        texts = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * TRAINING_TEXTS / count))
    counted = texts.mapInArrow(_statistics, "part string, given string, label long, n long").groupBy("part", "given", "label").agg(F.sum("n").alias("n"))
    ties = counted.where("part != 'alone'").toPandas()
    shapes = (
        counted.where("part = 'alone'").groupBy("given")
        .agg(F.sum("n").alias("n"), *(F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(len(KINDS) + 1)))
        .orderBy(F.desc("n"), "given").limit(SHAPES).toPandas()
    )
    counts = shapes[[f"n{k}" for k in range(len(KINDS) + 1)]].to_numpy(np.float64)
    # an unseen shape, and the start of every count, is almost surely not personal
    prior = np.array([5.0] + [0.05] * len(KINDS))
    counts = np.vstack([counts, np.zeros(len(KINDS) + 1)]) + prior
    return Field(
        {s: i for i, s in enumerate(shapes["given"])}, np.log(counts / counts.sum(axis=1, keepdims=True)),
        _ties(ties[ties.part == "near"])[0], *_ties(ties[ties.part == "far"]),
    )


def _spans_of(column: pa.Array, field: Field) -> Iterator[list[tuple[int, int, int, bool]]]:
    data, offsets = utf8(column)
    for a, b in slices(offsets):
        yield from field.spans(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])


def personal_spans(text: Column, field: Field) -> Column:
    """An array of ``kind, start, end, by_pattern`` for each text, by kind and then by place.

    Places count characters, ``end`` is the one after the last.  Null and empty
    texts give an empty array.
    """

    @F.arrow_udf("array<struct<kind:string,start:long,end:long,by_pattern:boolean>>")
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
        for column in columns:
            yield pa.array([[(KINDS[k], a, b, p) for k, a, b, p in own] for own in _spans_of(column, field)], pa.list_(span))
        return_memory()

    return find(text)


def masked(text: Column, field: Field) -> Column:
    """The text with each find replaced by its kind in brackets; overlapping finds take one such mark. Null stays null."""

    @F.arrow_udf("string")
    def mask(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for value, spans in zip(column, _spans_of(column, field)):
                if spans:
                    old, parts, at = value.as_py(), [], 0
                    for start, end, kind in sorted((a, b, k) for k, a, b, _ in spans):
                        if start >= at:
                            parts += [old[at:start], f"[{KINDS[kind]}]"]
                        at = max(at, end)
                    out.append("".join([*parts, old[at:]]))
                else:
                    out.append(value.as_py())
            yield pa.array(out, pa.string())
        return_memory()

    return mask(text)


def find_personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, found`` of every row of ``docs``, with the array of :func:`personal_spans`; its other columns are ignored."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), personal_spans(F.col(text_col), field).alias("found"))
