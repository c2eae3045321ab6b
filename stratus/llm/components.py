"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import stored


def _pointers(links: DataFrame, upward: bool) -> DataFrame:
    """Links every node's neighbours to the least node around it.

    ``upward`` moves the neighbours above a node, otherwise those below it.
    Either step keeps the components.  The least neighbour is an aggregate and is
    joined back, so that no task holds all links of a busy node.
    """
    if upward:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("node", "m").alias("m"))
    joined = around.join(least, around.a == least.node)
    moved = (joined.where("b > a") if upward else joined).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not upward:
        moved = moved.union(least.select("node", "m"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node that has a link, ``component`` being its least node.

    ``links`` has two long columns, one link a row, in any direction; links with
    a null end and links of a node to itself are ignored.  The steps alternate
    until every node points at the least one of its component, which takes about
    the logarithm of the longest path.
    """
    a, b = links.columns
    now = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"`{a}` != `{b}`").distinct(), "links"
    )
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct()
            )
        seen = mark
        now = stored(_pointers(_pointers(now, True), False), "links")
