"""Written intermediate tables and session limits that the text jobs share."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratus.session import new_run_dir

#: Bytes in an Arrow batch of texts.  Spark's own limit of rows alone would let
#: long texts fill a worker's memory.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a table in the cluster's shared folder and reads it back.

    This cuts the lineage, so that a lost executor costs no more than one stage,
    and keeps a result that several steps read from being computed again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Limits the bytes of the Arrow batches that Python workers get."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def return_memory() -> None:
    """Gives freed memory back to the system, to be called at the end of a task.

    Python workers live on between tasks, more of them than there are cores, and
    would keep what they once needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)
