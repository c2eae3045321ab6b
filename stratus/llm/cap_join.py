"""Similar embeddings by spherical-cap filters from structured random product codes.

A filter is a cap around a random direction.  Directions are pairs of a code word
for the first half of the components and one for the second, so a vector's scores
for all pairs follow from two short lists, and the caps that hold it are decoded
from these.  Vectors meet in the caps that they share, and each pair is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.blocks import dealt, roots, runs, shared
from stratus.llm.components import components
from stratus.llm.tables import stored
from stratus.llm.vectors import matrix, unit, usable

SIMILAR = 0.95
#: Caps that hold a vector, on average.  Two vectors at the limit share about half of them.
CAPS = 32
#: Vectors in a cap, on average: the number of caps grows with the table.
CAP_SIZE = 48
#: Larger caps are compared in blocks of this size.
BLOCK = 1024


@lru_cache(maxsize=4)
def _code(size: int, words: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Code words for both halves of the components, and the score from which a cap holds a vector."""
    rng = np.random.default_rng(11)
    halves = unit(rng.standard_normal((words, size // 2))), unit(rng.standard_normal((words, size - size // 2)))
    tries = unit(rng.standard_normal((64, size)))
    scores = (tries[:, : size // 2] @ halves[0].T)[:, :, None] + (tries[:, size // 2 :] @ halves[1].T)[:, None, :]
    wanted = min(scores.size, CAPS * len(tries))
    return *halves, float(np.partition(scores.ravel(), scores.size - wanted)[scores.size - wanted])


def caps_of(rows: np.ndarray, words: int) -> list[np.ndarray]:
    """The numbers of the caps that hold each unit vector, ascending; at least its best one."""
    if rows.shape[1] < 2:
        rows = np.pad(rows, ((0, 0), (0, 2 - rows.shape[1])))
    first, second, least = _code(rows.shape[1], words)
    left, right = rows[:, : rows.shape[1] // 2] @ first.T, rows[:, rows.shape[1] // 2 :] @ second.T
    out = []
    for a, b in zip(left, right):
        limit = min(least, a.max() + b.max())
        i = np.flatnonzero(a + b.max() >= limit)
        x, y = np.nonzero(a[i, None] + b >= limit)
        out.append(i[x] * words + y)
    return out


def _compare(ids: np.ndarray, rows: np.ndarray, weight: np.ndarray, chunk: np.ndarray, cap: int, caps: list[np.ndarray]):
    """Links inside one block: for each vector the weight of those linked here first, and the least one reachable."""
    close = unit(rows) @ unit(rows).T >= SIMILAR
    np.fill_diagonal(close, False)
    if chunk.min() != chunk.max():  # two blocks meet: each is compared in itself elsewhere
        close &= chunk[:, None] != chunk[None, :]
    fresh = close
    if close.any():  # a pair counts in the first cap that it shares
        owner, flat = np.repeat(np.arange(len(caps)), [len(c) for c in caps]), np.concatenate(caps)
        fresh = close & (shared(owner[flat < cap], flat[flat < cap], len(ids)) == 0)
    return fresh @ weight, roots(ids, close)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (_, cap, _, _), rows in runs(batches, ["size", "cap", "low", "high"]):
        ids, caps = rows["rep"].to_numpy(), [np.asarray(c) for c in rows["caps"].to_numpy()]
        n, root = _compare(ids, matrix(rows["vector"]), rows["weight"].to_numpy(), rows["chunk"].to_numpy(), cap, caps)
        some = (n > 0) | (root != ids)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some].astype(np.int64)), pa.array(root[some])], ["rep", "n", "root"])


def similar_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``table``: ``vec_id, n_links, component_id, kept``.

    Vectors with a cosine of at least 0.95 are linked.  ``n_links`` counts the
    other rows linked directly, ``component_id`` is the least id reachable over
    links, and ``kept`` marks the row that bears it.  Every link found is
    verified; one exactly at the limit is missed in about one of a thousand cases.

    Vectors that are null, zero or not finite have no link, nor have those
    without an id or of different lengths.  Equal vectors are compared once, as a
    class.  Caps that hold many vectors are compared block by block, and only
    counts and one link a vector leave a block.
    """
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    good = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    classes = stored(good.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight")), "vectors")
    words = max(2, int(np.ceil(np.sqrt(classes.count() * CAPS / CAP_SIZE))))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            caps: list = [None] * len(batch)
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                for i, found in zip(own.tolist(), caps_of(unit(matrix(vectors.take(pa.array(own)))), words)):
                    caps[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(caps, pa.list_(pa.int64()))], ["vector", "rep", "weight", "caps"])

    in_caps = stored(classes.mapInArrow(placed, "vector array<double>, rep long, weight long, caps array<long>"), "caps")
    members = in_caps.select("*", F.size("vector").alias("size"), F.explode("caps").alias("cap"))
    sizes = in_caps.select(F.size("vector").alias("size"), F.explode("caps").alias("cap")).groupBy("size", "cap").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    blocks = dealt(members.join(sizes, ["size", "cap"]), ["size", "cap"], F.col("rep"))
    found = stored(blocks.mapInArrow(_links, "rep long, n long, root long"), "links")
    counts = found.groupBy("rep").agg(F.sum("n").alias("n"))
    own = classes.join(counts, "rep", "left").select("vector", "rep", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"))
    copies = good.join(own, "vector").select("vec_id", "rep", "n")
    groups = components(found.select("rep", "root").union(copies.select("vec_id", "rep")))
    linked = copies.join(groups, copies.vec_id == groups.node, "left").select("vec_id", "n", F.coalesce("component", "vec_id").alias("component"))
    alone = rows.where(~(usable(F.col("vector")) & F.col("vec_id").isNotNull())).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).select(
        "vec_id", F.col("n").alias("n_links"), F.col("component").alias("component_id"), F.col("vec_id").eqNullSafe(F.col("component")).alias("kept")
    )
