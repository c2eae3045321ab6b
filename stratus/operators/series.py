"""Time-series queries over each station's hourly rows, live rows and readings.

Windows here run over a station's *hourly* or *daily* rows, whose count per
station is bounded by the time span, not by the reading rate.  The one query
over raw readings (outages) splits each station's timeline into hour buckets
and stitches the bucket boundaries from per-bucket extremes, so a busy
station is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.facts import RAIN

_HOUR = 3600


def _hour_index(c: str = "datetime"):
    return F.floor(F.unix_seconds(F.col(c)) / _HOUR).cast("bigint")


def missing_hours(hourly: DataFrame) -> DataFrame:
    """Clock hours without a row between each station's first and last hour."""
    span = hourly.groupBy("station_id").agg(
        F.min("datetime").alias("lo"), F.max("datetime").alias("hi")
    )
    every = span.select(
        "station_id",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
    )
    have = hourly.select("station_id", F.col("datetime").alias("hour_start"))
    return every.join(have, ["station_id", "hour_start"], "left_anti")


def station_outages(readings: DataFrame, min_gap_s: int = 3600) -> DataFrame:
    """Consecutive valid readings of a station at least ``min_gap_s`` apart."""
    r = readings.select("station_id", "ts", "seq").withColumn(
        "_bucket", F.date_trunc("hour", "ts")
    )
    within = Window.partitionBy("station_id", "_bucket").orderBy("ts", "seq")
    inner = r.select(
        "station_id", F.lag("ts").over(within).alias("gap_start"), F.col("ts").alias("gap_end")
    ).filter(F.col("gap_start").isNotNull())
    buckets = r.groupBy("station_id", "_bucket").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    across = buckets.select(
        "station_id",
        F.lag("hi").over(Window.partitionBy("station_id").orderBy("_bucket")).alias("gap_start"),
        F.col("lo").alias("gap_end"),
    ).filter(F.col("gap_start").isNotNull())
    gaps = inner.unionByName(across).withColumn(
        "gap_s", F.unix_seconds("gap_end") - F.unix_seconds("gap_start")
    )
    return gaps.filter(F.col("gap_s") >= min_gap_s).select("station_id", "gap_start", "gap_end", "gap_s")


def rain_events(hourly: DataFrame) -> DataFrame:
    """Maximal runs of consecutive clock hours with rain above zero."""
    wet = hourly.filter(F.col(RAIN) > 0).select("station_id", "datetime", RAIN)
    w = Window.partitionBy("station_id").orderBy("datetime")
    runs = wet.withColumn("_run", _hour_index() - F.row_number().over(w))
    return runs.groupBy("station_id", "_run").agg(
        F.min("datetime").alias("start_hour"),
        F.max("datetime").alias("end_hour"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum(F.col(RAIN).cast("decimal(18,6)")).cast("double").alias("rain_mm"),
        F.max_by("datetime", F.struct(F.col(RAIN), (-F.unix_seconds("datetime")).alias("e"))).alias("peak_hour"),
    ).drop("_run")


def dry_spells(live: DataFrame) -> DataFrame:
    """Each station's longest run of consecutive dry days (earliest on ties)."""
    days = live.groupBy("station_id", "time_key_id").agg(
        F.bool_and(F.col(RAIN).isNotNull() & (F.col(RAIN) == 0)).alias("dry")
    ).filter("dry").withColumn(
        "d", F.to_date(F.col("time_key_id").cast("string"), "yyyyMMdd")
    ).filter(F.col("d").isNotNull())
    w = Window.partitionBy("station_id").orderBy("d")
    runs = days.withColumn("_run", F.date_sub(F.col("d"), F.row_number().over(w).cast("int")))
    spells = runs.groupBy("station_id", "_run").agg(
        F.min("d").alias("start_day"), F.max("d").alias("end_day"), F.count(F.lit(1)).cast("int").alias("days")
    )
    best = spells.groupBy("station_id").agg(
        F.max_by(F.struct("start_day", "end_day", "days"),
                 F.struct(F.col("days"), (-F.unix_date("start_day")).alias("e"))).alias("s")
    )
    return best.select("station_id", "s.start_day", "s.end_day", "s.days")


def rolling_24h_rain(hourly: DataFrame) -> DataFrame:
    w = Window.partitionBy("station_id").orderBy(F.unix_seconds("datetime")).rangeBetween(-23 * _HOUR, 0)
    return hourly.select(
        "station_id", "hour_key_id",
        F.sum(F.col(RAIN).cast("decimal(18,6)")).over(w).cast("double").alias("rain_24h_mm"),
    )


def pressure_tendency(hourly: DataFrame) -> DataFrame:
    w = Window.partitionBy("station_id").orderBy(F.unix_seconds("datetime")).rangeBetween(-3 * _HOUR, -3 * _HOUR)
    earlier = F.first("press_pa").over(w)
    cnt = F.count(F.lit(1)).over(w)
    return hourly.select(
        "station_id", "hour_key_id", "press_pa",
        F.when(cnt > 0, F.col("press_pa") - earlier).alias("press_change_3h"),
    )


def hourly_temperature_interpolated(hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linear fill of missing hours between rows at most ``max_gap_hours`` apart."""
    w = Window.partitionBy("station_id").orderBy("datetime")
    pairs = hourly.select(
        "station_id", "datetime", "temp_c",
        F.lead("datetime").over(w).alias("t1"), F.lead("temp_c").over(w).alias("v1"),
    ).withColumn("gap", (F.unix_seconds("t1") - F.unix_seconds("datetime")) / _HOUR)
    pairs = pairs.filter((F.col("gap") > 1) & (F.col("gap") <= max_gap_hours))
    filled = pairs.select(
        "station_id", "datetime", "temp_c", "v1", "gap",
        F.explode(F.sequence(F.lit(1), (F.col("gap") - 1).cast("int"))).alias("k"),
    )
    return filled.select(
        "station_id",
        (F.col("datetime") + F.make_interval(hours=F.col("k"))).alias("datetime"),
        (F.col("temp_c") + (F.col("v1") - F.col("temp_c")) * F.col("k") / F.col("gap")).alias("temp_c"),
    )
