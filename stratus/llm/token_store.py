"""Token ids of documents in sharded binary blocks with a minimal perfect hash index.

The store is a Parquet table, so that it works on any file system that Spark
reaches and a failed or repeated write task leaves nothing behind.  Its row is a
block: the ids of consecutive documents as raw little-endian unsigned 32-bit
integers, and an index from document key to place.  Blocks follow each other in
ascending key order within a shard, shards likewise.

The index sends each of the block's ``n`` distinct keys to a number of its own
below ``n`` with about three bits a key: keys that hash to a bit of their own in
the first level take it, the others go on to the next level.  It answers for
unknown keys too, so a 16-bit fingerprint is kept of each key.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm.byte_bpe import vocabulary_path
from stratus.llm.pieces import PieceIds
from stratus.llm.tables import bound_batches
from stratus.llm.text_arrays import mix, utf8

#: A block is closed once it holds so many ids (8 MB).
BLOCK_IDS = 1 << 21
#: The key under which documents without an id are stored; they come first.
NULL_KEY = -(1 << 63)

_BLOCK = (
    "shard int, block int, first_key long, last_key long, start long, n_ids long, payload binary, ends binary, "
    "keys binary, levels array<int>, bits binary, fingerprints binary, places binary"
)


def build_index(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Sizes of the levels, their bits one after another, and the number of each distinct key."""
    left, levels, bits = np.arange(len(keys)), [], []
    place = np.zeros(len(keys), np.int64)
    base = 0
    while len(left):
        size = 2 * len(left) + 1
        at = _level_places(keys[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        own = alone[at]
        place[left[own]] = base + at[own]
        levels.append(size)
        bits.append(alone)
        base += size
        left = left[~own]
    flat = np.concatenate(bits) if bits else np.zeros(0, bool)
    return levels, flat, (np.cumsum(flat) - 1)[place] if len(keys) else place


def _level_places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(48)).astype("<u2")


def look_up(block: dict, keys: np.ndarray) -> np.ndarray:
    """For each key, the place of its first document in the block, or -1."""
    bits = np.unpackbits(np.frombuffer(block["bits"], np.uint8)).astype(bool)
    number = np.cumsum(bits) - 1
    fingerprints, places = np.frombuffer(block["fingerprints"], "<u2"), np.frombuffer(block["places"], "<u4")
    out, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(block["levels"]):
        at = base + _level_places(keys[left], level, size)
        hit = bits[at]
        slot = number[at[hit]]
        same = fingerprints[slot] == _fingerprints(keys[left[hit]])
        out[left[hit][same]] = places[slot[same]]
        left, base = left[~hit], base + size
    return out


def _block(shard: int, number: int, start: int, keys: list[int], ids: list[np.ndarray]) -> dict:
    key, size = np.array(keys, np.int64), np.fromiter(map(len, ids), np.int64, len(ids))
    distinct, first = np.unique(key, return_index=True)
    levels, bits, slot = build_index(distinct)
    fingerprints, places = np.zeros(len(distinct), "<u2"), np.zeros(len(distinct), "<u4")
    fingerprints[slot], places[slot] = _fingerprints(distinct), first
    return {
        "shard": shard, "block": number, "first_key": keys[0], "last_key": keys[-1], "start": start,
        "n_ids": int(size.sum()), "payload": np.concatenate(ids).astype("<u4").tobytes(),
        "ends": np.cumsum(size).astype("<u8").tobytes(), "keys": key.astype("<i8").tobytes(), "levels": levels,
        "bits": np.packbits(bits).tobytes(), "fingerprints": fingerprints.tobytes(), "places": places.tobytes(),
    }


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = next((t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()), b"")
    return PieceIds(
        lambda pieces: [e.ids for e in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)],
        special,
    )


def write_token_store(
    docs: DataFrame, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None
) -> None:
    """Encodes every text of ``docs`` and writes the store to the new folder ``path``.

    ``end_id`` closes each document.  Null and empty texts hold that id alone.
    Documents lie in ascending order of their id, those without one first; rows
    that repeat an id all stay, next to each other.  Other columns are ignored.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(vocabulary_path(vocabulary)), TaskContext.get().partitionId()
        number = start = held = 0
        keys: list[int] = []
        ids: list[np.ndarray] = []

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_block(shard, number, start, keys, ids)], _arrow_schema())

        for batch in batches:
            texts = encoder.texts(*utf8(batch.column("text")))
            for key, own in zip(batch.column("doc_id").to_pylist(), texts):
                keys.append(key)
                ids.append(np.append(own, np.uint32(end_id)))
                held += len(own) + 1
                if held >= BLOCK_IDS:
                    yield closed()
                    number, start, held, keys, ids = number + 1, start + held, 0, [], []
        if keys:
            yield closed()

    bound_batches(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_KEY)).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))  # spreads the rows of a much repeated id
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    ordered.mapInArrow(blocks, _BLOCK).write.option("compression", "zstd").parquet(path)


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _BLOCK.split(", "))])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, each found through its block's index.

    ``start`` counts the ids of all documents before it; the checksum covers its
    ids as stored.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                keys, payload = np.frombuffer(block["keys"], "<i8"), memoryview(block["payload"])
                run = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
                nth = np.arange(len(keys)) - np.repeat(run, np.diff(np.append(run, len(keys))))
                place = look_up(block, keys) + nth
                ends = np.frombuffer(block["ends"], "<u8").astype(np.int64)
                begins = np.append(0, ends[:-1])[place]
                ends = ends[place]
                sums = [zlib.crc32(payload[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NULL_KEY), pa.array(begins + block["base"] + block["start"]), pa.array(ends - begins), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    bound_batches(spark)
    blocks = spark.read.schema(_BLOCK).parquet(path)
    # one row a shard: as many as the writing job had tasks
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    return blocks.drop("first_key", "last_key", "n_ids", "block").join(F.broadcast(shards), "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def fetch(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """``doc_id, ids`` of the stored documents with these ids; unknown ids give no row.

    Only blocks whose key range holds one of the keys are read, and each key costs
    one look-up there.
    """
    wanted = sorted(set(keys))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                stored, ends = np.frombuffer(block["keys"], "<i8"), np.append(0, np.frombuffer(block["ends"], "<u8").astype(np.int64))
                ids, out = np.frombuffer(block["payload"], "<u4"), []
                for key, place in zip(wanted, look_up(block, np.array(wanted, np.int64)).tolist()):
                    while 0 <= place < len(stored) and stored[place] == key:
                        out.append({"doc_id": key, "ids": ids[ends[place] : ends[place + 1]].astype(np.int64)})
                        place += 1
                yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))]))

    inside = F.lit(False)
    for key in wanted:
        inside |= (F.col("first_key") <= key) & (F.col("last_key") >= key)
    return spark.read.schema(_BLOCK).parquet(path).where(inside).mapInArrow(found, "doc_id long, ids array<long>")
