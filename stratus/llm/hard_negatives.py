"""Hard negatives by Kronecker-packed products.

Vectors are compared by exact inner products of their integer components.  The
components of several candidates are made positive by a bias and put into separated
fields of one wide integer; one multiplication for each component of an anchor then
serves all of them, and the fields of the sum hold the exact products.  Integers of 53
bits are multiplied as floating-point matrices, which is exact; values too large for
that go through integers of any size.

Every anchor meets every row.  The rows are dealt once into chunks, and the anchors,
which are few, are sent to all chunks and pass by them batch by batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.tables import stored

#: Rows in a chunk at most, on average.
CHUNK = 200_000
#: Anchors and rows that are multiplied at once.
_ANCHORS, _ROWS = 128, 8_192
#: Fields of an integer of any size.
_WIDE_FIELDS = 16
_LONGS = np.iinfo(np.int64)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner product of each anchor with each row; both hold whole numbers as floats.

    The result has integers of 64 bits, or Python's own if the products may need more.
    """
    if not rows.shape[1]:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low, high = (int(np.abs(side).max(initial=0)) for side in (anchors, rows))
    width = (4 * rows.shape[1] * max(1, low) * max(1, high)).bit_length()
    fields, kind = (53 // width, np.float64) if width <= 53 else (_WIDE_FIELDS, object)
    if kind is object:
        anchors, rows = (np.array([[int(x) for x in row] for row in side.tolist()], object).reshape(side.shape) for side in (anchors, rows))
    packed = np.zeros((-(-len(rows) // fields), rows.shape[1]), kind)
    for field in range(fields):
        own = rows[field::fields] + high
        packed[: len(own)] += own * kind(2 ** (width * field)) if kind is not object else own * 2 ** (width * field)
    total = (anchors + low) @ packed.T
    total = total.astype(np.int64) if kind is not object else total
    out = np.zeros((len(anchors), len(rows)), total.dtype)
    for field in range(fields):
        own = out[:, field::fields]
        own[:] = (total[:, : own.shape[1]] >> (width * field)) & ((1 << width) - 1)
    # what the biases added
    sums = [side.sum(axis=1).astype(out.dtype) for side in (anchors, rows)]
    return out - (high * sums[0])[:, None] - (low * sums[1])[None] - rows.shape[1] * low * high


def _magnitude(rows: np.ndarray) -> np.ndarray:
    """Groups rows by size, so that a few huge ones don't widen the fields of all others."""
    return (np.frexp(np.abs(rows).max(axis=1, initial=0))[1] + 6) // 8


def _whole_numbers(column: pa.ChunkedArray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Scaled and rounded down components, one vector after another, and the length of each vector."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat), np.asarray(column.value_lengths())


class _Rows:
    """Rows with vectors of one length and size."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, place: np.ndarray):
        self.ids, self.labels, self.vectors, self.place = ids, labels, vectors, place


def _sorted_out(table: pa.Table, scale: float) -> dict[tuple[int, int], _Rows]:
    """The rows by length and size of their vectors."""
    flat, size = _whole_numbers(table["vector"], scale)
    start, ids, labels = np.cumsum(size) - size, table["vec_id"].to_numpy(), table["label"].to_numpy()
    out = {}
    for length in np.unique(size).tolist():
        own = np.flatnonzero(size == length)
        vectors = flat[start[own][:, None] + np.arange(length)]
        group = _magnitude(vectors)
        for g in np.unique(group).tolist():
            out[length, g] = _Rows(ids[own[group == g]], labels[own[group == g]], vectors[group == g], own[group == g])
    return out


def _first(score: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and row of the ``count`` highest allowed scores of each anchor, ties going to smaller ids."""
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -score[row, column], row))
    row, column = row[order], column[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    return row[nth < count], column[nth < count]


def _longs(score: np.ndarray) -> np.ndarray:
    return np.clip(score, _LONGS.min, _LONGS.max).astype(np.int64)


Pick = Callable[[np.ndarray, _Rows, _Rows, pa.RecordBatch], Iterator[dict]]


def _meet(batches: Iterator[pa.RecordBatch], scale: float, pick: Pick, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Scores each chunk's rows, which come first, with the anchors after them."""
    chunk, held, rows = None, [], None
    for batch in batches:
        key = batch.column("chunk").to_numpy() * 2 + batch.column("asks").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if chunk != key[a] // 2:
                chunk, held, rows = key[a] // 2, [], None
            part = batch.slice(a, b - a)
            if not key[a] % 2:
                held.append(part)
                continue
            if rows is None:
                table = pa.Table.from_batches(held, batch.schema)
                ids = table["vec_id"].to_numpy()
                once = np.append(True, ids[1:] != ids[:-1])[: len(ids)]
                rows, held = _sorted_out(table.filter(pa.array(once)), scale), []
            for (length, _), asking in _sorted_out(pa.Table.from_batches([part]), scale).items():
                for (other, _), own in rows.items():
                    if other == length:
                        for found in pick(own, asking, part):
                            yield pa.RecordBatch.from_pydict(found, schema)


def _tiles(rows: _Rows, asking: _Rows) -> Iterator[tuple[_Rows, _Rows, np.ndarray]]:
    for x in range(0, len(asking.ids), _ANCHORS):
        some = _Rows(*(v[x : x + _ANCHORS] for v in vars(asking).values()))
        for y in range(0, len(rows.ids), _ROWS):
            tile = _Rows(*(v[y : y + _ROWS] for v in vars(rows).values()))
            yield tile, some, packed_products(some.vectors, tile.vectors)


def hard_negatives(
    table: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: float = 256.0,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """Rows of ``table`` that are like an anchor but have another label, for each of the anchor's positives.

    Components are taken ``scale`` times and rounded down; a score is the inner product of
    these whole numbers, exact whatever their size (beyond 64 bits, the nearest long is
    returned and compared later).  An anchor's positives are the ``positives`` other rows of
    its label with the highest scores.  For each of them come the first ``negatives`` rows of
    another label whose score lies between ``least`` and ``most`` per cent of the positive's.
    Higher scores come first, then smaller ids.  The result has ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows without an id or label, and vectors that are null or hold null or non-finite
    components take no part; vectors of different lengths are never compared.  Of rows that
    repeat an id one counts, the same on every run.  Other columns are ignored.
    """
    def read(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        own = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return own.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))

    tie = F.xxhash64("label", "vector")
    rows = read(table)
    asked = stored(read(anchors).groupBy("vec_id").agg(F.min_by(F.struct("label", "vector"), tie).alias("r")).select("vec_id", "r.*"), "anchors")
    total = rows.count()
    # as many chunks as cores have work for, and more once these would be too large
    chunks = max(1, -(-total // CHUNK), min(4 * table.sparkSession.sparkContext.defaultParallelism, total // 500))
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("long")).withColumn("asks", F.lit(0))

    def met(asking: DataFrame, pick: Pick, schema: str) -> DataFrame:
        kinds = {"long": pa.int64()}
        fields = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
        sent = asking.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long")))).withColumn("asks", F.lit(1))
        both = dealt.unionByName(sent, allowMissingColumns=True).repartition(chunks, "chunk").sortWithinPartitions("chunk", "asks", "vec_id", tie)
        return both.mapInArrow(lambda batches: _meet(batches, scale, pick, fields), schema)

    def like(own: _Rows, asking: _Rows, part: pa.RecordBatch) -> Iterator[dict]:
        order, theirs = np.argsort(own.labels, kind="stable"), np.argsort(asking.labels, kind="stable")
        for label in np.intersect1d(own.labels, asking.labels):
            some = [np.searchsorted(x.labels[o], [label, label + 1]) for x, o in ((own, order), (asking, theirs))]
            inside = [_Rows(*(v[o[a:b]] for v in vars(x).values())) for x, o, (a, b) in ((own, order, some[0]), (asking, theirs, some[1]))]
            for tile, them, score in _tiles(*inside):
                row, column = _first(score, tile.ids, tile.ids[None] != them.ids[:, None], positives)
                yield {"anchor_id": them.ids[row], "positive_id": tile.ids[column], "positive_score": _longs(score[row, column])}

    found = met(asked, like, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = stored(found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives).drop("n"), "positives")

    def unlike(own: _Rows, asking: _Rows, part: pa.RecordBatch) -> Iterator[dict]:
        near = part.column("positives").to_pylist()
        pairs = [(i, p["positive_id"], p["positive_score"]) for i, place in enumerate(asking.place.tolist()) for p in near[place]]
        which, positive, high = (np.array(c) for c in zip(*pairs))
        for x in range(0, len(asking.ids), _ANCHORS):
            some = _Rows(*(v[x : x + _ANCHORS] for v in vars(asking).values()))
            inside = (which >= x) & (which < x + _ANCHORS)
            owner, to, top = which[inside] - x, positive[inside], high[inside]
            for tile, them, score in _tiles(own, some):
                other = tile.labels[None] != them.labels[:, None]
                # least * positive <= 100 * score <= most * positive, in whole numbers
                low = np.array([-(-least * p // 100) for p in top.tolist()])
                up = np.array([most * p // 100 for p in top.tolist()])
                row, column = _first(score[owner], tile.ids, other[owner] & (score[owner] >= low[:, None]) & (score[owner] <= up[:, None]), negatives)
                yield {
                    "anchor_id": them.ids[owner[row]], "positive_id": to[row], "negative_id": tile.ids[column],
                    "positive_score": top[row], "negative_score": _longs(score[owner[row], column]),
                }

    near = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = asked.join(near, asked.vec_id == near.anchor_id).drop("anchor_id")
    dealt = dealt.withColumn("positives", F.lit(None).cast(near.schema["positives"].dataType))
    found = met(asking, unlike, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
