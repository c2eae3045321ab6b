"""Bringing stored fact tables in line with the keys and the calendar of the star schema.

Both tables are partitioned by day key.  Only partitions that hold a faulty row, or
get one back under its right day, are rewritten.  What is removed goes to a quarantine
first, so that a stopped repair loses nothing and can be run again; a second repair
finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.calendar import calendar_days
from stratus.operators import facts
from stratus.plans.upserts import PARTS, read_hourly, read_live
from stratus.session import shared_dir, use_utc
from stratus.sources.landing import append_new, ensure_table
from stratus.sources.partitions import only_partitions, replace_partitions

OUTSIDE, REPEATED, WITHOUT_LIVE_ROWS = "outside_calendar", "repeated_key", "no_live_rows"
#: A removed row is kept as JSON with the table it was in; ``row_key`` tells equal rows apart.
QUARANTINE_SCHEMA = "row_key string, station_id bigint, reason string, content string, source string"


def _nth(keys: list[str], *order: Column) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def _judged(rows: DataFrame, keys: list[str], *order: Column) -> DataFrame:
    """Adds why a row has to go, if it has to: no calendar day, or not the first of its key."""
    days = calendar_days(rows.sparkSession).withColumnRenamed("time_key_id", "_known")
    dated = rows.withColumn("_own_day", facts.day_key(F.col("datetime"))).join(days, F.col("_own_day") == F.col("_known"), "left")
    inside = F.col("_known").isNotNull()
    return dated.withColumn("_nth", F.when(inside, _nth([*keys, "_known"], *order))).withColumn(
        "reason", F.when(~inside, OUTSIDE).when(F.col("_nth") > 1, REPEATED)
    ).drop("_known", "_nth", "_own_day")


def judged_live(live: DataFrame) -> DataFrame:
    """Live rows with ``reason``; of rows sharing a station and time, the last load has none."""
    return _judged(live, ["station_id", "datetime"], F.desc("live_key_id"), F.xxhash64(*live.columns))


def repaired_live(live: DataFrame) -> DataFrame:
    """The rows that stay, with the keys that follow from their time, and no dirty flag."""
    time = F.col("datetime")
    return judged_live(live).where("reason is null").withColumns({
        "hour_key_id": facts.hour_key(time), "time_key_id": facts.day_key(time), "hour": F.hour(time), "updated": F.lit(0),
    }).select(*facts.LIVE_COLUMNS)


def _quarantine(removed: DataFrame, path: str, source: str) -> None:
    columns = [c for c in removed.columns if c != "reason"]
    rows = removed.select("station_id", "reason", F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("content"), F.lit(source).alias("source"))
    copy = _nth(["station_id", "content"], F.col("reason"))
    keyed = rows.withColumn("row_key", F.sha2(F.concat_ws("|", "source", "content", copy.cast("string")), 256))
    append_new(keyed.select("row_key", "station_id", "reason", "content", "source"), path, QUARANTINE_SCHEMA, "row_key", ["source"])


def repair_store(spark: SparkSession, live_path: str, hour_path: str, quarantine_path: str) -> None:
    """Repairs the live and the hourly table, which must not be written meanwhile.

    Live rows outside the calendar and all but the last load of a station and time are
    removed; keys are set from the time.  Hours are rolled up again from the live rows of
    their day; hours of days without live rows stay, one for each key.
    """
    use_utc(spark)
    shared_dir(spark)
    ensure_table(spark, quarantine_path, QUARANTINE_SCHEMA, ["source"])
    live, hourly = read_live(spark, live_path), read_hourly(spark, hour_path)

    judged = judged_live(live).checkpoint()
    _quarantine(judged.where("reason is not null"), quarantine_path, "live")
    time = F.col("datetime")
    right = F.col("hour_key_id").eqNullSafe(facts.hour_key(time)) & F.col("time_key_id").eqNullSafe(facts.day_key(time)) & F.col("hour").eqNullSafe(F.hour(time)) & F.col("updated").eqNullSafe(F.lit(0))
    faulty = judged.where(F.col("reason").isNotNull() | ~right)
    # where a faulty row lies and, if it stays, where it belongs
    parts = faulty.select("time_key_id").union(faulty.where("reason is null").select(facts.day_key(time))).distinct().checkpoint()
    mended = repaired_live(live).checkpoint()
    stray = mended.join(F.broadcast(parts), "time_key_id", "left_semi")  # a calendar day each
    replace_partitions(stray.select(*facts.LIVE_COLUMNS), live_path, *PARTS, parts)

    day = ["station_id", "time_key_id"]
    rolled = facts.hourly_rollup(mended).select(*facts.HOUR_COLUMNS).checkpoint()
    order = [F.desc(c) for c in facts.HOUR_COLUMNS if c not in ("station_id", "hour_key_id")]
    with_live = mended.select(*day).distinct().withColumn("_live", F.lit(True))
    known = rolled.select("station_id", "hour_key_id").withColumn("_rolled", F.lit(True))
    old = _judged(hourly, ["station_id", "hour_key_id"], *order).join(with_live, day, "left").join(known, ["station_id", "hour_key_id"], "left")
    old = old.withColumn("reason", F.coalesce("reason", F.when(F.col("_live") & F.col("_rolled").isNull(), WITHOUT_LIVE_ROWS))).checkpoint()
    _quarantine(old.where("reason is not null").select(*facts.HOUR_COLUMNS, "reason"), quarantine_path, "hourly")
    kept = old.where("reason is null and _rolled is null").select(*facts.HOUR_COLUMNS)
    content = kept.unionByName(rolled).checkpoint()
    changed = content.exceptAll(hourly).unionByName(hourly.exceptAll(content)).select("time_key_id").distinct().checkpoint()
    replace_partitions(only_partitions(content, "time_key_id", changed), hour_path, *PARTS, changed)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
