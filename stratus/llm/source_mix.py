"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken equally often, ``x`` times on
average.  Each is taken ``floor(x)`` times for certain; the fraction left over is
a probability of one copy more.  Pairs of documents pass that probability, counted
in words, to one another at random until one of the two is settled at 0 or 1.
What each source takes then misses its target by half a document at most.  Groups
of documents are settled side by side, and the one document that each leaves open
meets others in the next level of a tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.tables import stored
from stratus.llm.text_arrays import mix

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: No source, and so no document, is taken more often.
MOST_COPIES = 3
#: Documents settled in one group, and groups that meet in the next level.
GROUP = 20_000
#: Columns that ``mix_sources`` adds.
RESULTS = ("source_size", "target", "copies", "taken")


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (``source, size``).

    Targets share the whole size by weight, none above three times its source's
    size; what is cut off is shared again among the others by weight.  The result
    and its windows have a row a source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(order) - 1) % len(WEIGHTS) + 1).cast("double")
    everything, before = Window.partitionBy(), Window.orderBy("level", "source").rowsBetween(Window.unboundedPreceding, -1)
    most = F.lit(float(MOST_COPIES)) * F.col("source_size")
    # sources reach their limit in the order of limit over weight, as the size for each unit of weight rises
    ranked = totals.withColumn("weight", weight).withColumn("most", most).withColumn("level", F.col("most") / F.col("weight"))
    unit = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    shared = ranked.withColumn("unit", unit)
    # the first source in this order that stays below its limit settles the unit for all that do
    first = F.min(F.when(F.col("level") >= F.col("unit"), F.struct("level", (-F.col("unit")).alias("unit")))).over(everything)
    last = -first["unit"]
    return shared.select("source", "source_size", F.least("most", F.col("weight") * last).alias("target"))


def _settle(size: np.ndarray, chance: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Passes chances between neighbours until at most one is neither 0 nor 1; keeps the sum of size times chance."""
    chance = chance.copy()
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    turn = np.uint64(0)
    while len(open_) > 1:
        i, j = open_[: len(open_) // 2 * 2].reshape(-1, 2).T
        to_i = np.minimum(size[i] * (1 - chance[i]), size[j] * chance[j])
        to_j = np.minimum(size[i] * chance[i], size[j] * (1 - chance[j]))
        draw = mix(key[i] * np.uint64(0x9E3779B97F4A7C15) + key[j] + turn) / 2.0**64
        up = draw * (to_i + to_j) < to_j
        moved = np.where(up, to_i, -to_j)
        # the one that is settled gets its exact end value
        full_i = np.where(up, to_i == size[i] * (1 - chance[i]), to_j == size[i] * chance[i])
        full_j = np.where(up, to_i == size[j] * chance[j], to_j == size[j] * (1 - chance[j]))
        new_i = np.where(full_i, up, np.clip(chance[i] + moved / size[i], 0, 1))
        new_j = np.where(full_j, ~up, np.clip(chance[j] - moved / size[j], 0, 1))
        chance[i], chance[j] = new_i, new_j
        open_ = open_[(chance[open_] > 0) & (chance[open_] < 1)]
        turn += np.uint64(1)
    return chance


def _settle_group(rows: pd.DataFrame) -> pd.DataFrame:
    key = mix(rows["key"].to_numpy(np.int64).view(np.uint64))
    order = np.lexsort((rows["size"], key))  # the same order in every run
    rows, key = rows.iloc[order], key[order]
    return rows.assign(chance=_settle(rows["size"].to_numpy(np.float64), rows["chance"].to_numpy(), key))


def mix_sources(sizes: DataFrame) -> DataFrame:
    """The rows of ``sizes`` with ``source_size, target, copies, taken``.

    ``sizes`` has ``doc_id, source, size``, and maybe more columns.  ``copies`` is
    how often the mix takes the document and ``taken`` its words times that.
    Documents without words are taken 0 times.  Draws depend on the rows
    alone, so a second run agrees; rows that repeat an id are rounded one by one.
    Columns that are named like one of the four results are replaced.
    """
    # more columns travel under names of their own, as theirs may be in use here
    names = {c if c in ("doc_id", "source", "size") else f"more_{i}": c for i, c in enumerate(sizes.columns) if c not in RESULTS}
    fixed = stored(sizes.select(*[F.col(f"`{c}`").alias(name) for name, c in names.items()]), "sizes")
    extra = [name for name in names if name.startswith("more_")]
    targets = source_targets(fixed)
    average = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        fixed.join(targets, fixed.source.eqNullSafe(targets.source)).drop(targets.source)
        .withColumn("sure", F.floor(average).cast("long"))
        .withColumn("chance", F.when(F.col("size") > 0, average - F.col("sure")).otherwise(0.0))
        .withColumn("key", F.xxhash64("doc_id", *extra))
    )
    largest = fixed.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    groups = max(1, -(-largest // GROUP))
    rows = rows.withColumn("part", F.pmod("key", F.lit(groups)))
    done, schema = None, rows.schema
    while True:
        settled = stored(rows.groupBy("source", "part").applyInPandas(_settle_group, schema), "settled")
        whole = settled.where("chance in (0, 1)")
        done = whole if done is None else done.union(whole)
        rows = settled.where("chance not in (0, 1)")
        if groups == 1:
            break
        groups = -(-groups // GROUP)
        rows = rows.withColumn("part", F.pmod("part", F.lit(groups)))
    # one document of each source is still open: it goes to the nearer end, so the target is missed by half of it at most
    everything = done.union(rows.withColumn("chance", F.round("chance")))
    copies = F.when(F.col("size") > 0, F.col("sure") + F.col("chance").cast("long")).otherwise(F.lit(0))
    return everything.withColumn("copies", copies.cast("long")).select(
        *[F.col(name).alias(c) for name, c in names.items()],
        "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
    )


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, source, size`` of every row of ``docs``, the size in words; its other columns are ignored."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
