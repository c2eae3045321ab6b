"""Data-quality reports over landed lines and valid readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.config import DEFAULT, EtlConfig
from stratus.functions.lines import file_day
from stratus.operators.readings import classify


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("station_id", file_day(F.col("file_name")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("lines")
    )


def line_copies(raw: DataFrame) -> DataFrame:
    """One row per landed seq with its number of copies (rows)."""
    return raw.groupBy("seq").agg(
        F.first("station_id").alias("station_id"),
        F.first("file_name").alias("file_name"),
        F.first("line").alias("line"),
        F.count(F.lit(1)).alias("copies"),
    )


def station_quality_daily(raw: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    lines = classify(line_copies(raw), cfg)
    return (
        lines.groupBy("station_id", "day")
        .agg(
            F.sum("copies").alias("rows_landed"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        )
        .withColumn("replayed_rows", F.col("rows_landed") - F.col("lines"))
        .withColumn("reject_share", F.col("rejected") / F.col("lines"))
    )


def replayed_lines(raw: DataFrame) -> DataFrame:
    return line_copies(raw).filter(F.col("copies") > 1).select("seq", "station_id", "file_name", "copies")


def duplicate_readings(valid: DataFrame) -> DataFrame:
    """The same reading under several seq (one frame heard by several receivers)."""
    keys = ["station_id", "ts", "press", "temp1", "temp2", "hum", "soil", "ticks"]
    return (
        valid.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("min_seq"))
        .filter(F.col("copies") >= 2)
        .select("min_seq", "station_id", "ts", "copies")
    )


def clock_skew_readings(valid: DataFrame) -> DataFrame:
    off = F.datediff(F.to_date("ts"), F.col("day"))
    return valid.filter(F.to_date("ts") != F.col("day")).select(
        "seq", "station_id", "day", "ts", off.cast("int").alias("days_off")
    )


def landing_delay_daily(valid_landed: DataFrame) -> DataFrame:
    """Per station and day: readings, largest delay and readings over a day late.

    ``valid_landed`` holds valid readings with their ``landed_at``.
    """
    delay = (F.unix_micros("landed_at") - F.unix_micros("ts")) / F.lit(1_000_000)
    return (
        valid_landed.withColumn("delay", delay.cast("bigint"))
        .groupBy("station_id", "day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.max("delay").alias("max_delay_s"),
            F.count(F.when(F.col("delay") > 86400, 1)).alias("late_readings"),
        )
    )
