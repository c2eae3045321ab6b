"""Aligning the tokens of two tokenizers over the same bytes.

Two token sequences of one text share some token ends.  These cuts split the text
into groups, the smallest parts that both tokenizers cover with whole tokens.  The
cuts are found by divide and conquer: bisect finds a common end near the middle of a
stretch, both halves are searched in turn, and a stretch without a common end is a
group.  All stretches of a block of texts are searched side by side.

Both tokenizers begin a new token at a space after other signs, so a text is cut
there first and every distinct stretch of a block is encoded and aligned once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from zstandard import ZstdCompressor, ZstdDecompressor

from stratus.llm.byte_bpe import Vocabulary
from stratus.llm.pieces import PieceIds
from stratus.llm.tables import bound_batches, return_memory, stored
from stratus.llm.text_arrays import slices, span_hashes, utf8

_BLANK = "▁"  # how the piece vocabulary writes a space

#: Bytes of text in a block at most; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21


def shared_cuts(a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which of the ascending token ends ``a`` are also among ``b``.

    ``first`` has the index in ``a`` of each stretch's first token, and their number;
    both sequences end together at the end of a stretch.
    """
    low, high = first[:-1], first[1:] - 1  # ends that may be shared, apart from the last
    cut = np.zeros(len(a), bool)
    cut[high] = True
    low, high = low[low < high], high[low < high]
    while len(low):
        middle, found = (low + high) // 2, np.full(len(low), -1)
        waiting, reach = np.arange(len(low)), 0
        while len(waiting):
            left, right = np.maximum(low[waiting], middle[waiting] - reach), np.minimum(high[waiting], middle[waiting] + reach + 1)
            size = right - left
            owner = np.repeat(waiting, size)
            at = np.repeat(left - np.cumsum(size) + size, size) + np.arange(size.sum())
            same = b[np.searchsorted(b, a[at])] == a[at]
            at, owner = at[same], owner[same]
            order = np.lexsort((np.abs(at - middle[owner]), owner))
            nearest, place = np.unique(owner[order], return_index=True)
            found[nearest] = at[order][place]
            waiting = waiting[(found[waiting] < 0) & ((left > low[waiting]) | (right < high[waiting]))]
            reach = 2 * reach + 1
        low, high, found = low[found >= 0], high[found >= 0], found[found >= 0]
        cut[found] = True
        low, high = np.concatenate([low, found + 1]), np.concatenate([found, high])
        low, high = low[low < high], high[low < high]
    return cut


class Strings:
    """Byte strings by number, looked up as arrays."""

    def __init__(self, strings: list[bytes]):
        self.size = np.fromiter(map(len, strings), np.int64, len(strings))
        self.at = np.cumsum(self.size) - self.size
        self.text = np.frombuffer(b"".join(strings), np.uint8)

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        size = self.size[numbers]
        return self.text[np.repeat(self.at[numbers] - np.cumsum(size) + size, size) + np.arange(size.sum())]


class Aligned(NamedTuple):
    """Distinct stretches of text; the arrays have an item for each, or for each link of all of them."""

    faithful: np.ndarray  # whether both tokenizers' bytes are the stretch's own
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array  # "a1,a2|b1;a3|b2,b3;": ids of both sides, each group closed by a semicolon
    n_links: np.ndarray
    links: np.ndarray  # a token of each side whose bytes overlap, as one number


class TokenizerPair:
    """A byte-level vocabulary of the tokenizers library and a piece vocabulary of sentencepiece."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        first, self.second = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        first.encode_special_tokens = True  # their strings in a text are plain text
        first.no_truncation()
        first.no_padding()
        self.first = PieceIds(lambda pieces: [e.ids for e in first.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)])
        pieces = list(map(self.second.id_to_piece, range(self.second.vocab_size())))
        if any(_BLANK in p.lstrip(_BLANK) for p in pieces):
            raise ValueError(f"{piece_path} has pieces that go on after a space")
        self.blank = pieces.index(_BLANK)
        self.bytes_a = Strings(Vocabulary(byte_path).bytes)
        self.bytes_b = Strings([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(_BLANK, " ").encode() for i, p in enumerate(pieces)])
        #: Each id within a side of a group, at its end, and at the end of the group.
        self.ids = max(len(self.bytes_a.size), len(pieces))
        self.names = Strings([b"%d%c" % (i, sign) for sign in b",|;" for i in range(self.ids)])

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """All ids of each side, and how many each stretch has."""
        raw, cuts = data.tobytes(), offsets.tolist()
        # the piece tokenizer puts a space before what it gets
        rest = [raw[x + 1 : y].decode() for x, y in zip(cuts[:-1], cuts[1:])]
        second = [ids if text else [self.blank] for text, ids in zip(rest, self.second.encode(rest, num_threads=1))]
        first = self.first.texts(data, offsets)
        sizes = [np.fromiter(map(len, side), np.int64, len(side)) for side in (first, second)]
        return [
            (np.concatenate([np.zeros(0, np.uint32), *first]).astype(np.int64), sizes[0]),
            (np.fromiter(chain.from_iterable(second), np.int64, int(sizes[1].sum())), sizes[1]),
        ]

    def align(self, data: np.ndarray, offsets: np.ndarray) -> Aligned:
        """Aligns the stretches at ``offsets``; each begins with a space and has no later one but in white space."""
        sides, tables = self._encode(data, offsets), (self.bytes_a, self.bytes_b)
        faithful, place = np.ones(len(offsets) - 1, bool), np.arange(len(offsets) - 1)
        for (ids, n), table in zip(sides, tables):
            owner = np.repeat(place, n)
            faithful &= np.bincount(owner, table.size[ids], len(place)) == np.diff(offsets)
        for (ids, n), table in zip(sides, tables):  # of the right length: compare the bytes
            fits = faithful.copy()
            owner = np.repeat(place, np.where(fits, np.diff(offsets), 0))
            wrong = table.joined(ids[np.repeat(fits, n)]) != data[np.repeat(fits, np.diff(offsets))]
            faithful[owner[wrong]] = False
        (a, n_a), (b, n_b) = ((ids[np.repeat(faithful, n)], np.where(faithful, n, 0)) for ids, n in sides)
        end_a, end_b = np.cumsum(self.bytes_a.size[a]), np.cumsum(self.bytes_b.size[b])
        first_a, first_b = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
        cut_a = shared_cuts(end_a, end_b, np.append(first_a[:-1][faithful], len(a)))
        cut_b = np.zeros(len(b), bool)
        cut_b[np.searchsorted(end_b, end_a[cut_a])] = True

        # each group's tokens of the first side, then those of the second
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        names = np.zeros(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + self.ids * cut_a
        names[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + 2 * self.ids * cut_b
        bounds = np.concatenate([[0], np.cumsum(self.names.size[names])])[first_a + first_b]
        groups = pa.Array.from_buffers(pa.large_binary(), len(faithful), [None, pa.py_buffer(bounds), pa.py_buffer(self.names.joined(names))])

        ends = np.sort(np.concatenate([end_a[~cut_a], end_b]), kind="stable")  # two tokens overlap between one end and the next
        links = a[np.searchsorted(end_a, ends)] * len(self.bytes_b.size) + b[np.searchsorted(end_b, ends)]
        until = np.concatenate([[0], end_a])[first_a]  # bytes before each stretch
        n_groups = np.diff(np.concatenate([[0], np.cumsum(cut_a)])[first_a])
        return Aligned(faithful, n_a, n_b, n_groups, groups, np.diff(np.searchsorted(ends, until, "right")), links)


@lru_cache(maxsize=1)
def _pair(byte_path: str, piece_path: str) -> TokenizerPair:
    return TokenizerPair(byte_path, piece_path)


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each stretch, and for each text the index of its first one.

    A stretch begins with a text and at a space after a sign that isn't white space.
    """
    before = np.concatenate([[32], data[:-1]])
    # white space outside ASCII ends in two bytes of which the first is one of these
    earlier = np.concatenate([[32, 32], data[:-2]])[: len(data)]
    solid = ((before > 32) & (before < 127)) | ((before > 127) & ~np.isin(earlier, [0xC2, 0x80, 0x81, 0x9A]))
    begins = (data == 32) & solid
    begins[offsets[:-1]] = True
    start = np.flatnonzero(begins)
    return start, np.searchsorted(start, offsets)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An example of each distinct value, the most frequent first, and for every value the number of its example.

    Small numbers for what is frequent are stored in less space.
    """
    _, example, which = np.unique(values, return_index=True, return_inverse=True)
    order = np.argsort(-np.bincount(which, minlength=len(example)), kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return example[order], rank[which]


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed unsigned 32-bit integers, all their first bytes before all their second ones."""
    return ZstdCompressor().compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _distinct(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[np.append(True, numbers[1:] != numbers[:-1])] if len(numbers) else numbers


def _spread(counts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chosen runs of an array cut into ``counts`` items each: the index of every item, and which choice it is of."""
    size = counts[which]
    owner = np.repeat(np.arange(len(which)), size)
    return (np.cumsum(counts) - counts)[which][owner] + np.arange(len(owner)) - (np.cumsum(size) - size)[owner], owner


#: Numbers of each block, packed; ``groups`` are the stretches' groups one after another.
_NUMBERS = ["n_parts", "parts", "n_a", "n_b", "n_groups", "n_links", "links", "docs", "group_bytes"]
_BLOCK = ", ".join(["block long, doc_id array<long>, groups binary, pairs binary", *(f"{name} binary" for name in _NUMBERS)])


def _block(texts: pa.Array, pair: TokenizerPair) -> dict[str, np.ndarray | bytes]:
    """The distinct stretches of some texts, which of them make up each text, and in how many texts each pair of ids is linked."""
    filled = texts.cast(pa.large_string()).fill_null("")
    nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    data, offsets = utf8(pc.binary_join_element_wise(nothing, filled, space))
    begins, ends, hashes, n_parts = [], [], [], []
    for a, b in slices(offsets):
        part = data[offsets[a] : offsets[b]]
        start, first = stretches(part, offsets[a : b + 1] - offsets[a])
        end = np.append(start[1:], len(part))
        hashes.append(span_hashes(part, start, end, fold_case=False))
        begins.append(start + offsets[a])
        ends.append(end + offsets[a])
        n_parts.append(np.diff(first))
    example, parts = _numbered(np.concatenate(hashes))
    n_parts, begin, size = np.concatenate(n_parts), np.concatenate(begins)[example], np.concatenate(ends)[example] - np.concatenate(begins)[example]
    own = np.concatenate([[0], np.cumsum(size)])
    found = pair.align(data[np.repeat(begin - own[:-1], size) + np.arange(own[-1])], own)

    owner = np.repeat(np.arange(len(n_parts)), n_parts)
    bad = np.bincount(owner, ~found.faithful[parts], len(n_parts)) > 0
    bad |= np.diff(offsets) <= 1  # nothing but the space put before it
    parts, n_parts = parts[~bad[owner]], np.where(bad, 0, n_parts)

    example, links = _numbered(found.links)
    pairs = found.links[example]
    held = _distinct(np.repeat(np.arange(len(n_parts)), n_parts) * len(found.faithful) + parts)  # each stretch once a text
    at, which = _spread(found.n_links, held % max(1, len(found.faithful)))
    linked = _distinct((held // max(1, len(found.faithful)))[which] * max(1, len(pairs)) + links[at])
    docs = np.bincount(linked % max(1, len(pairs)), minlength=len(pairs))
    group_bytes = np.diff(np.frombuffer(found.groups.buffers()[1], np.int64)[: len(found.groups) + 1])
    return {
        "n_parts": n_parts, "parts": parts, "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": found.n_links,
        "links": links, "pairs": pairs, "docs": docs, "group_bytes": group_bytes, "groups": found.groups.buffers()[2].to_pybytes(),
    }


def _sums(block: dict, answers: pa.Table) -> pa.Table:
    """A row for each text of a block, given the corpus-wide count of its pairs that have one."""
    array = {name: _unpacked(block[name]) for name in _NUMBERS}
    count, best = (np.zeros(len(array["docs"]), np.int64) for _ in range(2))
    count[answers["number"].to_numpy()], best[answers["number"].to_numpy()] = answers["count"].to_numpy(), answers["best"].to_numpy()
    links, ends = (np.concatenate([[0], np.cumsum(array[name])]) for name in ("n_links", "n_parts"))

    def by_part(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values[array["links"]])])[links])

    def by_text(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(values[array["parts"]])])[ends]))

    text, cuts = ZstdDecompressor().decompress(block["groups"]), np.concatenate([[0], np.cumsum(array["group_bytes"])]).tolist()
    names = [text[x:y] for x, y in zip(cuts[:-1], cuts[1:])]
    names = list(map(names.__getitem__, array["parts"].tolist()))
    groups = [b"".join(names[x:y])[:-1] for x, y in zip(ends[:-1].tolist(), ends[1:].tolist())]
    return pa.table({
        "doc_id": pa.array(block["doc_id"], pa.int64()), "n_a": by_text(array["n_a"]), "n_b": by_text(array["n_b"]),
        "n_groups": by_text(array["n_groups"]), "n_links": by_text(array["n_links"]), "n_best": by_text(by_part(best)),
        "count_sum": by_text(by_part(count)), "groups": pa.array(groups, pa.binary()).cast(pa.string()),
    })


def align_tokenizers(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How two tokenizers' tokens of each text fit together, and how usual their links are in the corpus.

    Both encode the text with a space before it.  ``groups`` lists the ids of both sides
    between two shared token ends, as in ``a1,a2|b1;a3|b2,b3``.  Two tokens whose bytes
    overlap are linked; the count of a pair of ids is the number of texts that link it.
    ``n_best`` counts the links to the partner that an id of the first side has most
    often (or as often), ``count_sum`` adds up the counts of all links.

    Null and empty texts have no tokens, nor do texts whose tokens' bytes differ from
    the text, for instance since a tokenizer rewrites some signs.  Rows that repeat an
    id or a text each count.  Other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = byte_path or os.path.join(folder, "byte_bpe_50k.json"), piece_path or os.path.join(folder, "piece_bpe_32k.model")
    size_b = SentencePieceProcessor(model_file=paths[1]).vocab_size()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in slices(utf8(batch.column("text"))[1], BLOCK_BYTES):
                part = batch.slice(a, b - a)
                found = _block(part.column("text"), _pair(*paths))
                row = {name: _packed(found[name]) for name in _NUMBERS} | {"pairs": found["pairs"].astype(np.int64).tobytes()}
                row |= {"block": number, "doc_id": part.column("doc_id").to_pylist(), "groups": ZstdCompressor().compress(found["groups"])}
                yield pa.RecordBatch.from_pylist([row], schema)
                number += 1
        return_memory()

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, held = np.frombuffer(row["pairs"], np.int64), _unpacked(row["docs"])
                # pairs that occur only in texts without tokens don't count
                number = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(number), row["block"])), pa.array(number.astype(np.int32)), pa.array(pairs[number]), pa.array(held[number])],
                    ["block", "number", "pair", "docs"],
                )

    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _BLOCK.split(", "))])
    bound_batches(docs.sparkSession)
    table = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(blocks, _BLOCK), "blocks")
    asked = table.select("block", "pairs", "docs").mapInArrow(requests, "block long, number int, pair long, docs long")
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.floor(F.col("pair") / size_b))
    # a row for each id of the first vocabulary at most
    most = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("most")))
    known = counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.select("block", "number", "pair").join(known, "pair")

    # as many answers as the block has distinct pairs
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("number", "count", "best")).alias("answers"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                given = row.column("answers").flatten()
                block = row.drop_columns(["answers"]).to_pylist()[0]
                yield from _sums(block, pa.Table.from_struct_array(given)).to_batches()
        return_memory()

    return table.drop("pairs").join(gathered, "block", "left").mapInArrow(
        texts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
