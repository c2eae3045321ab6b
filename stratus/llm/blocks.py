"""Comparing the members of large groups block by block, many groups to a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dealt(members: DataFrame, keys: list[str], member: Column) -> DataFrame:
    """Rows of ``members``, which have ``chunks``, sent to each pair of chunks of their group that holds theirs.

    Adds ``chunk, low, high``; a block is a group's pair of chunks ``low, high``.
    The rows of a block lie together.
    """
    own = (
        members.withColumn("chunk", F.pmod(F.xxhash64(member), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other")).drop("other", "chunks")
    )
    block = [*keys, "low", "high"]
    return own.repartition(*block).sortWithinPartitions(*block)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
    """The rows of each run of equal integer keys, also over the borders of batches."""
    held: list[pa.Table] = []
    key = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        values = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in keys], axis=1)
        cut = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cut.tolist()], [*cut.tolist(), len(values)]):
            if a == b:
                continue
            if held and key != tuple(values[a].tolist()):
                yield key, pa.concat_tables(held).combine_chunks()
                held = []
            key = tuple(values[a].tolist())
            held.append(table.slice(a, b - a))
    if held:
        yield key, pa.concat_tables(held).combine_chunks()


def shared(owner: np.ndarray, item: np.ndarray, count: int) -> np.ndarray:
    """For each two of ``count`` owners, how many items they have in common; ``owner, item`` is given once at most."""
    _, place, times = np.unique(item, return_inverse=True, return_counts=True)
    often = times > 1
    column = np.where(often, np.cumsum(often) - 1, -1)[place]
    out = np.zeros((count, count), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(often.sum()), 512):
        a, b = np.searchsorted(column, [low, low + 512])
        holds = np.zeros((count, 512), np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        out += holds @ holds.T
    return out


def roots(ids: np.ndarray, close: np.ndarray) -> np.ndarray:
    """The least id that each one reaches over the links in ``close``."""
    root = ids.copy()
    a, b = np.nonzero(close)
    while True:
        now = root.copy()
        np.minimum.at(now, a, root[b])
        if (now == root).all():
            return root
        root = now
