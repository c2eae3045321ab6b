"""Per-burst (live) and hourly fact rows of the star schema.

Live rows carry one burst's summary and rain with its hour key
(``yyyyMMddHH``), day key (``yyyyMMdd``) and hour of day.  Hourly rows roll the
live rows of one station-hour up: means of the burst values (each burst
counts once), the sum of known rain, and the most frequent soil class with
ties going to the class seen most recently.

Live rows are clustered by (station, hour key) once; the key dedup and the
two aggregates of the hourly rollup all reuse that clustering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURE_COLUMNS = ["temp_c", "press_pa", "humidity_perc", "humidity_soil_raw"]
RAIN = "rain_since_last_reading_mm"

LIVE_COLUMNS = [
    "live_key_id", "station_id", "hour_key_id", "datetime", "hour", "time_key_id",
    *MEASURE_COLUMNS, "humidity_soil", RAIN, "updated",
]
HOUR_COLUMNS = [
    "station_id", "hour_key_id", "datetime", "hour", "time_key_id",
    *MEASURE_COLUMNS, "humidity_soil", RAIN,
]


def hour_key(ts: Column) -> Column:
    """The hour as a number; null from the year 2148 on, where it no longer fits an integer."""
    return F.date_format(ts, "yyyyMMddHH").try_cast("int")


def day_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd").try_cast("int")


def hour_start_of_key(key: Column) -> Column:
    return F.try_to_timestamp(key.cast("string"), F.lit("yyyyMMddHH"))


def live_rows(rained: DataFrame) -> DataFrame:
    """Live fact rows of bursts with rain; one row per (station_id, datetime).

    When two bursts of a station share a middle time (a receiver clock reset
    can do that) the one of the later day file, then the greater first seq,
    is kept.  ``live_key_id`` is the burst's first seq: unique, and the same
    whenever the same burst is rebuilt.
    """
    payload = F.struct(
        "first_seq", "day", "temp_c", "press_pa", "humidity_perc", "humidity_soil_raw",
        "humidity_soil", F.col("rain_mm").alias(RAIN),
    )
    # cluster once by (station, hour): the key dedup below and the hourly
    # rollup after it both group by keys that contain these two
    keyed = rained.withColumn("hour_key_id", hour_key(F.col("datetime"))).repartition("station_id", "hour_key_id")
    kept = keyed.groupBy("station_id", "hour_key_id", "datetime").agg(
        F.max_by(payload, F.struct("day", "first_seq")).alias("b")
    )
    return kept.select(
        F.col("b.first_seq").alias("live_key_id"),
        "station_id",
        "hour_key_id",
        "datetime",
        F.hour("datetime").alias("hour"),
        day_key(F.col("datetime")).alias("time_key_id"),
        *[F.col(f"b.{c}").alias(c) for c in MEASURE_COLUMNS],
        F.col("b.humidity_soil").alias("humidity_soil"),
        F.col(f"b.{RAIN}").alias(RAIN),
        F.lit(0).alias("updated"),
        F.col("b.day").alias("day"),
    )


def _dec(c: str) -> Column:
    return F.col(c).cast("decimal(18,6)")


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of values whose exact decimal ``total`` and ``count`` are known.

    The sum stays exact in decimal; the single division is done in double so
    no decimal scale is lost to precision limits.
    """
    return F.when(count > 0, total.cast("double") / count)


def _class_stats(live: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and soil class: burst count, latest time and measure sums."""
    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.max("datetime").alias("_latest"),
    ]
    for c in MEASURE_COLUMNS + [RAIN]:
        aggs += [F.sum(_dec(c)).alias(f"_s_{c}"), F.count(c).alias(f"_c_{c}")]
    return live.groupBy(*keys, "humidity_soil").agg(*aggs)


def _roll_classes(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Combine class stats into one row per key with the modal class."""
    top = F.max(F.when(F.col("humidity_soil").isNotNull(), F.struct(
        F.col("_n").alias("n"), F.col("_latest").alias("latest"), F.col("humidity_soil").alias("label")
    )))
    aggs = [
        top.alias("_top"),
        F.collect_list(F.when(F.col("humidity_soil").isNotNull(), F.col("_n"))).alias("_ns"),
        F.sum("_n").alias("_rows"),
    ]
    for c in MEASURE_COLUMNS + [RAIN]:
        aggs += [F.sum(f"_s_{c}").alias(f"_s_{c}"), F.sum(f"_c_{c}").alias(f"_c_{c}")]
    return stats.groupBy(*keys).agg(*aggs)


def hourly_rollup(live: DataFrame) -> DataFrame:
    """Hourly fact rows from live rows (null hour keys and null values ignored)."""
    keys = ["station_id", "hour_key_id"]
    rows = live.filter(F.col("hour_key_id").isNotNull())
    rolled = _roll_classes(_class_stats(rows, keys), keys)
    return rolled.select(
        "station_id", "hour_key_id",
        hour_start_of_key(F.col("hour_key_id")).alias("datetime"),
        (F.col("hour_key_id") % 100).alias("hour"),
        (F.col("hour_key_id") / 100).cast("int").alias("time_key_id"),
        *[exact_mean(F.col(f"_s_{c}"), F.col(f"_c_{c}")).alias(c) for c in MEASURE_COLUMNS],
        F.col("_top.label").alias("humidity_soil"),
        F.when(F.col(f"_c_{RAIN}") > 0, F.col(f"_s_{RAIN}").cast("double")).alias(RAIN),
    )


def hourly_soil_mode(live: DataFrame) -> DataFrame:
    """Modal soil class per station-hour with its burst count and a tie flag."""
    keys = ["station_id", "hour_key_id"]
    rows = live.filter(F.col("hour_key_id").isNotNull())
    stats = rows.groupBy(*keys, "humidity_soil").agg(
        F.count(F.lit(1)).alias("_n"), F.max("datetime").alias("_latest")
    )
    rolled = stats.groupBy(*keys).agg(
        F.max(F.when(F.col("humidity_soil").isNotNull(), F.struct(
            F.col("_n").alias("n"), F.col("_latest").alias("latest"), F.col("humidity_soil").alias("label")
        ))).alias("_top"),
        F.collect_list(F.when(F.col("humidity_soil").isNotNull(), F.col("_n"))).alias("_ns"),
    )
    return rolled.select(
        *keys,
        F.col("_top.label").alias("humidity_soil"),
        F.col("_top.n").alias("bursts"),
        (F.size(F.filter("_ns", lambda x: x == F.col("_top.n"))) > 1).alias("tied"),
    )


def prevailing_class(live: DataFrame, keys: list[str]) -> DataFrame:
    """Most frequent soil class per ``keys``, ties to the most recent class."""
    stats = live.filter(F.col("humidity_soil").isNotNull()).groupBy(*keys, "humidity_soil").agg(
        F.count(F.lit(1)).alias("_n"), F.max("datetime").alias("_latest")
    )
    return stats.groupBy(*keys).agg(
        F.max(F.struct(F.col("_n"), F.col("_latest"), F.col("humidity_soil"))).alias("_top")
    ).select(*keys, F.col("_top.humidity_soil").alias("humidity_soil"))
