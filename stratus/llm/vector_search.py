"""Nearest neighbours by stable projections, kd-trees and a chi-square stopping test.

Unit vectors are projected to a few dimensions with normal random numbers.  Over
the draw of these numbers, the squared projected distance of two vectors is their
squared distance times a chi-square variable.  So once the nearest neighbours
found lie at distance ``r``, a vector nearer than that has a projected distance of
at most ``r`` times the root of a chi-square quantile, but for a stated chance.
A search takes vectors in the order of their projected distance, verifies them and
stops when no closer one can be expected.

The same test prunes twice: a kd-tree over the whole table deals its rows into
cells, each with a tree of its own.  A query searches its own cell first and then
the cells and leaves that the test doesn't rule out.
"""

from __future__ import annotations

from functools import lru_cache
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.tables import stored
from stratus.llm.vectors import matrix, unit, usable

#: Projected dimensions (even), and the chance that the test keeps a true neighbour.
DIMENSIONS, KEEP = 8, 0.99
#: Rows in a cell on average, queries searched together, and rows in a leaf.
CELL, QUERIES, LEAF = 20_000, 5_000, 64
#: Rows that the tree over all cells is fitted on; every row is indexed.
SAMPLE = 20_000


@lru_cache(maxsize=1)
def _quantile() -> float:
    """The chi-square quantile of ``KEEP``, from the closed form for an even number of dimensions."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        term = total = exp(-x / 2)
        for k in range(1, DIMENSIONS // 2):
            term *= x / 2 / k
            total += term
        low, high = (x, high) if 1 - total < KEEP else (low, x)
    return high


def project(rows: np.ndarray) -> np.ndarray:
    return unit(rows) @ np.random.default_rng(5).standard_normal((rows.shape[1], DIMENSIONS))


def split(points: np.ndarray, parts: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Halves the points at the median of their widest dimension until there are ``parts`` boxes.

    Each box is given with the points in it and its corners; together the boxes
    fill the space.
    """
    everywhere = np.full(points.shape[1], np.inf)
    boxes = [(np.arange(len(points)), -everywhere, everywhere)]
    while len(boxes) < parts:
        halves = []
        for rows, low, high in boxes:
            own = points[rows]
            if len(rows) < 2 or (own == own[0]).all():
                halves.append((rows, low, high))
                continue
            axis = int(np.ptp(own, axis=0).argmax())
            at = np.median(own[:, axis])
            if at == own[:, axis].min():  # many equal values: keep some on both sides
                at = own[own[:, axis] > at, axis].min()
            left_high, right_low = high.copy(), low.copy()
            left_high[axis] = right_low[axis] = at
            below = own[:, axis] < at
            halves += [(rows[below], low, left_high), (rows[~below], right_low, high)]
        if len(halves) == len(boxes):
            break
        boxes = halves
    return boxes


def _gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    gap = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
    return (gap * gap).sum(axis=2)


def _search(data: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """The nearest rows of one cell for each query, within its radius."""
    out: list[tuple[int, int, float]] = []
    if len(data) and len(queries):
        rows, ids = matrix(data["vector"]), data["vec_id"].to_numpy()
        length = np.sqrt((rows * rows).sum(axis=1))
        points = project(rows)
        leaves = split(points, -(-len(rows) // LEAF))
        low = np.stack([points[r].min(axis=0) if len(r) else np.full(DIMENSIONS, np.inf) for r, _, _ in leaves])
        high = np.stack([points[r].max(axis=0) if len(r) else np.full(DIMENSIONS, np.inf) for r, _, _ in leaves])
        asked = matrix(queries["vector"])
        for query, number, place, radius in zip(asked, queries["vec_id"].to_pylist(), project(asked), queries["radius"].to_pylist()):
            gap = _gaps(place[None], low, high)[0]
            order, best, at, step = np.argsort(gap, kind="stable"), np.zeros((0, 2)), 0, 4
            while at < len(order) and gap[order[at]] <= _quantile() * radius:
                near = np.concatenate([leaves[i][0] for i in order[at : at + step]])
                near = near[ids[near] != number]
                score = (rows[near] * query).sum(axis=1) / (length[near] * np.sqrt((query * query).sum()))
                best = np.concatenate([best, np.stack([score, near], axis=1)])
                best = best[np.lexsort((ids[best[:, 1].astype(np.int64)], -best[:, 0]))[:count]]
                if len(best) == count:
                    radius = min(radius, max(0.0, 2 - 2 * best[-1, 0]) + 1e-9)
                at, step = at + step, 2 * step
            out += [(number, int(ids[int(i)]), s) for s, i in best]
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})


def nearest(table: DataFrame, queries: DataFrame, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest rows of ``table`` for each row of ``queries``.

    Both tables have an id and a vector; nearness is the cosine, ties go to the
    smaller id, and a query never finds its own id.  With fewer rows, all are
    returned.  Rows without an id and vectors that are null, zero or not finite
    take no part, nor do vectors of another length than most.  Queries that repeat
    an id are searched once.  Each true neighbour is found with a chance of about
    0.99.
    """
    def read(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return own.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())

    rows, asked = read(table), read(queries).dropDuplicates(["vec_id"])
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    total = size["count"] if size else 0
    width = size["size"] if size else 0
    rows, asked = rows.where(F.size("vector") == width), asked.where(F.size("vector") == width)
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= int((1 << 20) * SAMPLE / total)).limit(2 * SAMPLE)
    cells = split(project(matrix(drawn.select("vector").toArrow()["vector"])) if total > CELL else np.zeros((1, DIMENSIONS)), -(-total // CELL))
    low, high = np.stack([c[1] for c in cells]), np.stack([c[2] for c in cells])

    def cells_of(batches):
        for batch in batches:
            points = project(matrix(batch.column("vector"))) if len(batch) else np.zeros((0, DIMENSIONS))
            inside = np.zeros(len(batch), np.int64)
            for i in range(len(low)):
                inside[((points >= low[i]) & (points < high[i])).all(axis=1)] = i
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(inside)], ["vec_id", "vector", "cell"])

    def cells_within(batches):
        for batch in batches:
            points = project(matrix(batch.column("vector"))) if len(batch) else np.zeros((0, DIMENSIONS))
            reach = _gaps(points, low, high) <= _quantile() * batch.column("radius").to_numpy()[:, None]
            reach[np.arange(len(batch)), batch.column("cell").to_numpy()] = False
            query, cell = np.nonzero(reach)
            chosen = batch.take(pa.array(query))
            yield pa.RecordBatch.from_arrays([chosen.column("vec_id"), chosen.column("vector"), pa.array(cell), chosen.column("radius")], ["vec_id", "vector", "cell", "radius"])

    placed = stored(rows.mapInArrow(cells_of, "vec_id long, vector array<double>, cell long"), "cells")
    # a cell of many equal projections can't be split by place, so it is split by id
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL)).cast("int").alias("parts"))
    groups = max(1, -(-asked.count() // QUERIES))
    data = placed.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    data = data.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def searched(asking: DataFrame) -> DataFrame:
        spread = (
            asking.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
            .withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).cast("int"))
        )
        key = ["cell", "part", "group"]
        return data.groupBy(*key).cogroup(spread.groupBy(*key)).applyInArrow(
            lambda a, b: _search(a, b, count), "query_id long, vec_id long, score double"
        )

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    home = asked.mapInArrow(cells_of, "vec_id long, vector array<double>, cell long")
    first = stored(best(searched(home.withColumn("radius", F.lit(4.0)))), "home")
    if len(cells) > 1:
        # squared distance of the last neighbour found; the greatest possible one if there are too few
        reached = first.groupBy("query_id").agg(F.when(F.count("*") == count, F.greatest(F.lit(0.0), 2 - 2 * F.min("score")) + 1e-9).alias("radius"))
        wider = home.join(reached, home.vec_id == reached.query_id, "left").select("vec_id", "vector", "cell", F.coalesce("radius", F.lit(4.0)).alias("radius"))
        others = wider.mapInArrow(cells_within, "vec_id long, vector array<double>, cell long, radius double")
        first = best(first.drop("rank").union(searched(others)))
    return first.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
