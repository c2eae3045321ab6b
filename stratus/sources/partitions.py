"""Replacing whole partitions of a stored table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import shared_dir


def _key(column: str):
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def without_markers(table: DataFrame, partition_cols: list[str]) -> DataFrame:
    """The rows of a table kept by :func:`replace_partitions`: all that hold anything but their partition."""
    return table.where(reduce(or_, (F.col(c).isNotNull() for c in table.columns if c not in partition_cols)))


def only_partitions(table: DataFrame, column: str, parts: DataFrame) -> DataFrame:
    """The rows of the partitions that ``parts`` lists in ``column``, reading no other partition.

    For tables partitioned by day: the list, at most one value a calendar day,
    becomes part of the filter, so that files of other days are not even opened.
    """
    return table.where(F.col(column).isin([row[0] for row in parts.select(column).distinct().collect()]))


def write_table(rows: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Writes ``rows`` as a new table and returns it as read back, with the same columns."""
    rows.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def replace_partitions(content: DataFrame, path: str, column: str, parts: DataFrame) -> None:
    """Makes ``content`` the rows of exactly the partitions that ``parts`` lists in ``column``.

    A partition overwrite leaves partitions alone that get no row, so one that
    becomes empty gets a marker, a row without any value, which
    :func:`without_markers` hides.  Rows of other partitions are refused before
    anything is written.  ``content`` must not be read from the partitions that it
    replaces; a checkpoint of it is.
    """
    wanted = parts.select(_key(column).alias("_part"), column).dropDuplicates(["_part"])
    shared_dir(content.sparkSession)
    held = content.select(_key(column).alias("_part")).distinct().checkpoint()
    stray = held.join(wanted, "_part", "left_anti").first()
    if stray:
        raise ValueError(f"rows of partition {column}={stray['_part']} are not to be replaced")
    emptied = wanted.join(held, "_part", "left_anti")
    markers = emptied.select(*(F.col(c) if c == column else F.lit(None).cast(content.schema[c].dataType).alias(c) for c in content.columns))
    # each partition's rows go to few tasks, and so to few files
    content.unionByName(markers).hint("rebalance", column).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(column).parquet(path)
