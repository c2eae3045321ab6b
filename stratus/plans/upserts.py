"""Upserts and the hourly refresh on day-partitioned fact tables.

Both tables are partitioned by ``time_key_id``.  Each job reads only what it
needs to decide which day partitions change, rebuilds those partitions'
content, materialises it (``checkpoint``, in the shared folder) and replaces
exactly those partitions, also those that are left without a row.  Running a job again on
the same input rewrites the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import cycle, facts
from stratus.session import shared_dir
from stratus.sources import schemas
from stratus.sources.partitions import replace_partitions, without_markers

PARTS = ["time_key_id"]


def create_fact_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").partitionBy(*PARTS).parquet(path)


def read_live(spark: SparkSession, path: str) -> DataFrame:
    return without_markers(spark.read.schema(schemas.LIVE).parquet(path), PARTS).select(*facts.LIVE_COLUMNS)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return without_markers(spark.read.schema(schemas.HOUR).parquet(path), PARTS).select(*facts.HOUR_COLUMNS)


def upsert_live_table(spark: SparkSession, path: str, new_rows: DataFrame) -> None:
    """Upsert ``new_rows`` into the live table at ``path`` by (station_id, datetime)."""
    shared_dir(spark)
    stored = read_live(spark, path)
    keys = ["station_id", "datetime"]
    top = stored.agg(F.max("live_key_id")).first()[0]
    new = new_rows.select(*facts.LIVE_COLUMNS).checkpoint()
    # partitions that receive a new row or lose a replaced row
    replaced = stored.join(new.select(*keys), keys, "left_semi").select("time_key_id")
    parts = new.select("time_key_id").unionByName(replaced).distinct().checkpoint()
    affected = stored.join(parts, "time_key_id", "left_semi")
    content = cycle.upsert_live(affected, new, top=top).checkpoint()
    replace_partitions(content, path, *PARTS, parts)


def refresh_hourly_table(spark: SparkSession, live_path: str, hour_path: str) -> None:
    """Recompute changed hours from all their live rows, then clear the dirty flags."""
    shared_dir(spark)
    live = read_live(spark, live_path)
    hour = read_hourly(spark, hour_path)
    keys = ["station_id", "hour_key_id"]
    changed = cycle.changed_keys(live).checkpoint()
    recomputed = facts.hourly_rollup(live.join(changed, keys, "left_semi")).select(*facts.HOUR_COLUMNS)
    stored_parts = hour.join(changed, keys, "left_semi").select("time_key_id")
    parts = recomputed.select("time_key_id").unionByName(stored_parts).distinct().checkpoint()
    kept = hour.join(parts, "time_key_id", "left_semi").join(changed, keys, "left_anti")
    content = kept.unionByName(recomputed).checkpoint()
    replace_partitions(content, hour_path, *PARTS, parts)

    # acknowledge: every live row gets updated = 0 (only partitions holding other values change)
    dirty_parts = live.filter(~F.col("updated").eqNullSafe(F.lit(0))).select("time_key_id").distinct().checkpoint()
    cleared = cycle.acknowledge(live.join(dirty_parts, "time_key_id", "left_semi")).checkpoint()
    replace_partitions(cleared, live_path, *PARTS, dirty_parts)
