"""Readers and writers of the pipeline's parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.session import bound_tasks, table_path, use_utc
from stratus.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the data folder ``base`` with its fixed schema."""
    use_utc(spark)
    bound_tasks(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))
