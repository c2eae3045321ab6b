"""Byte-level BPE encoding by speculation and verification, and decoding.

The longest vocabulary entry is taken from the left of each distinct piece, again
and again.  Such a guess is the merge order's own result exactly if every two
neighbouring tokens are compatible, that is, if the merges of their joined bytes
end in these two tokens; all neighbours of all guesses are checked at once as
arrays.  Only pieces with a pair that fails are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.pieces import PieceIds
from stratus.llm.tables import bound_batches, return_memory
from stratus.llm.text_arrays import utf8

_NEVER = np.iinfo(np.int64).max
#: Pieces of more bytes are merged one by one.
_LONG_PIECE = 100


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _letters_to_bytes() -> dict[str, int]:
    """The letters that vocabulary files write for bytes: printable ones stand for themselves."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and the special token of a vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _letters_to_bytes()
        names = content["model"]["vocab"]
        size = 1 + max([*names.values(), *(t["id"] for t in content["added_tokens"])])
        self.bytes: list[bytes] = [b""] * size
        self.ids: dict[bytes, int] = {}
        for name, token in names.items():
            own = bytes(letters[c] for c in name)
            self.bytes[token], self.ids[own] = own, token
        self.special = b""
        for token in content["added_tokens"]:
            self.special = self.bytes[token["id"]] = token["content"].encode()
            self.special_id = token["id"]
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        #: The greatest length of a token that begins with these two bytes.
        self.reach: dict[bytes, int] = {}
        for own in self.ids:
            self.reach[own[:2]] = max(len(own), self.reach.get(own[:2], 0))
        #: Merge that makes a token (-1 for single bytes), and its halves.
        self.rank, self.left, self.right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(content["model"]["merges"]):
            a, b, whole = names[a], names[b], names[a + b]
            self.merges[a, b] = rank, whole
            self.rank[whole], self.left[whole], self.right[whole] = rank, a, b
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pairs = keys[order]
        self.pair_rank = np.arange(len(keys))[order]
        self.whole = np.array([whole for _, whole in self.merges.values()], np.int64)
        #: All tokens' bytes in a row, to decode by.
        self.size = np.fromiter(map(len, self.bytes), np.int64, size)
        self.at = np.cumsum(self.size) - self.size
        self.text = np.frombuffer(b"".join(self.bytes), np.uint8)

    def guess(self, piece: bytes) -> list[int]:
        """Greedy longest match from the left."""
        ids, reach, out, at, end = self.ids, self.reach, [], 0, len(piece)
        while at < end:
            to = min(end, at + reach.get(piece[at : at + 2], 1))
            while (token := ids.get(piece[at:to])) is None:
                to -= 1
            out.append(token)
            at = to
        return out

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """The exact results: the earliest merge first, from left to right, in all pieces side by side."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        tokens, word = self.single[data], np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        rank = np.full(len(tokens), _NEVER)  # of the pair that begins here
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._pair_ranks(tokens[inner], tokens[inner + 1])
        out: list[list[int]] = [[]] * len(pieces)
        while len(tokens):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            size = np.diff(np.append(first, len(tokens)))
            least = np.minimum.reduceat(rank, first)
            for i in np.flatnonzero(least == _NEVER).tolist():
                out[word[first[i]]] = tokens[first[i] : first[i] + size[i]].tolist()
            going = np.repeat(least < _NEVER, size)
            at = np.flatnonzero((rank == np.repeat(least, size)) & going)
            at = at[np.concatenate(([True], word[at[1:]] != word[at[:-1]]))] if len(at) else at
            tokens[at] = self.whole[rank[at]]
            going[at + 1] = False
            at = (np.cumsum(going) - 1)[at]
            tokens, word, rank = tokens[going], word[going], rank[going]
            for i in (at, at[at > 0] - 1):
                rank[i] = _NEVER
                i = i[i + 1 < len(word)]
                i = i[word[i] == word[i + 1]]
                rank[i] = self._pair_ranks(tokens[i], tokens[i + 1])
        return out

    def merge_long(self, piece: bytes) -> list[int]:
        """The same for one piece of any length, in steps that grow little faster than it."""
        tokens = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(tokens) and (found := self.merges.get((tokens[i], tokens[after[i]]))):
                heapq.heappush(waiting, (found[0], i, tokens[i], tokens[after[i]]))

        for i in range(len(tokens) - 1):
            offer(i)
        while waiting:
            _, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j] = self.merges[a, b][1], -1
            after[i] = after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [t for t in tokens if t >= 0]

    def _pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * len(self.bytes) + b
        place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[place] == key, self.pair_rank[place], _NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair, whether merging its joined bytes gives this very pair.

        The merges inside both tokens are undone from the last to the first.  A
        merge across the border that would have come before the one just undone
        shows that the pair doesn't last.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        good = np.ones(len(a), bool)
        open_, limit = np.arange(len(a)), np.full(len(a), _NEVER)
        while len(open_):
            fails = self._pair_ranks(a, b) < limit
            good[open_[fails]] = False
            go_on = ~fails & ((self.rank[a] >= 0) | (self.rank[b] >= 0))
            open_, a, b = open_[go_on], a[go_on], b[go_on]
            in_left = self.rank[a] > self.rank[b]
            # of two equal merges the left one comes first, also before one across the border
            limit = np.where(in_left, self.rank[a], self.rank[b] + 1)
            a, b = np.where(in_left, self.right[a], a), np.where(in_left, b, self.left[b])
        return good

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece: a guess where all its neighbours are compatible, else exact merging."""
        out = [[self.special_id] if p == self.special else self.guess(p) for p in pieces]
        flat = np.fromiter((t for own in out for t in own), np.int64)
        owner = np.repeat(np.arange(len(out)), np.fromiter(map(len, out), np.int64, len(out)))
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = inner[~self.compatible(flat[inner], flat[inner + 1])]
        failed = np.unique(owner[wrong]).tolist()
        short = [i for i in failed if len(pieces[i]) <= _LONG_PIECE]
        for i, exact in zip(short, self.merge([pieces[i] for i in short])):
            out[i] = exact
        for i in failed:
            if len(pieces[i]) > _LONG_PIECE:
                out[i] = self.merge_long(pieces[i])
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        total = np.cumsum(size)
        if not len(total):
            return b""
        return self.text[np.repeat(self.at[ids] - total + size, size) + np.arange(total[-1])].tobytes()


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceIds:
    vocabulary = _vocabulary(path)
    return PieceIds(vocabulary.encode, vocabulary.special)


def encoded(text: Column, path: str | None = None) -> Column:
    """The token ids of a text as little-endian unsigned 32-bit integers in one binary value.

    They are those of the tokenizers library without added special tokens; the
    special token's own string in a text is encoded as that token.  Null and
    empty texts give an empty value.
    """

    @F.arrow_udf("binary")
    def encode_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary_path(path))
        for column in texts:
            yield pa.array([ids.tobytes() for ids in encoder.texts(*utf8(column))], pa.binary())

    return encode_texts(text)


def decoded(ids: Column, path: str | None = None) -> Column:
    """The text of token ids written by :func:`encoded`; null stays null, broken characters become U+FFFD."""

    @F.arrow_udf("string")
    def decode_ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(vocabulary_path(path))
        for column in columns:
            yield pa.array(
                [None if v is None else vocabulary.decode(np.frombuffer(v, "<u4")).decode("utf-8", "replace") for v in column.to_pylist()],
                pa.string(),
            )

    return decode_ids(ids)


def encoded_exactly(text: Column, path: str | None = None) -> Column:
    """``ids`` as in :func:`encoded`, and ``exact``: whether they decode to the very text."""

    @F.arrow_udf("ids binary, exact boolean")
    def encode_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, vocabulary = _encoder(vocabulary_path(path)), _vocabulary(vocabulary_path(path))
        for column in texts:
            data, offsets = utf8(column)
            ids = encoder.texts(data, offsets)
            exact = [vocabulary.decode(own) == data[a:b].tobytes() for own, a, b in zip(ids, offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.StructArray.from_arrays([pa.array([own.tobytes() for own in ids], pa.binary()), pa.array(exact, pa.bool_())], ["ids", "exact"])
        return_memory()

    return encode_texts(text)


def encode_and_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every row of ``docs``; its other columns are ignored.

    Both steps run in one worker, which then holds the vocabulary once.
    """

    @F.arrow_udf("ids binary, decoded string")
    def both_ways(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, vocabulary = _encoder(vocabulary_path(path)), _vocabulary(vocabulary_path(path))
        for column in texts:
            ids = encoder.texts(*utf8(column))
            back = [vocabulary.decode(own).decode("utf-8", "replace") for own in ids]
            yield pa.StructArray.from_arrays([pa.array([own.tobytes() for own in ids], pa.binary()), pa.array(back, pa.string())], ["ids", "decoded"])
        return_memory()

    bound_batches(docs.sparkSession)
    found = docs.select(F.col(id_col).alias("doc_id"), both_ways(F.col(text_col)).alias("found"))
    return found.select("doc_id", F.shiftright(F.octet_length("found.ids"), 2).cast("long").alias("n_tokens"), "found.ids", "found.decoded")
