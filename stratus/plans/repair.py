"""Repair of the stored facts after lines that landed late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators import facts
from stratus.sources.partitions import only_partitions, replace_partitions, without_markers

_PART = "time_key_id"


def _changed_days(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Station-days with a row that only one of the tables has, or that differs in anything but its id and flag."""
    keys = ["station_id", "datetime"]
    value = F.struct("day", *[c for c in facts.LIVE_COLUMNS if c not in ("live_key_id", "updated")])
    both = rebuilt.select(*keys, value.alias("new")).join(stored.select(*keys, value.alias("old")), keys, "full")
    differing = both.where(~F.col("new").eqNullSafe(F.col("old")))
    return differing.select("station_id", F.explode(F.array("new.day", "old.day")).alias("day")).where("day is not null")


def repair_days(live_path: str, hourly_path: str, rebuilt: DataFrame, late_days: DataFrame) -> DataFrame:
    """Replaces the touched station-days in the stored live and hourly tables; returns the repaired live rows.

    ``rebuilt`` holds the live rows of all lines with the ``day`` of their day
    file, as the stored live table does.  Touched are the ``late_days`` and every
    other day whose rows changed: rain looks back along time, so a reading of a
    receiver whose clock was reset can change rain in any day file.
    """
    spark = rebuilt.sparkSession
    columns = [*facts.LIVE_COLUMNS, "day"]
    rebuilt = rebuilt.select(*columns).checkpoint()

    def stored() -> DataFrame:
        return without_markers(spark.read.schema(rebuilt.schema).parquet(live_path), [_PART]).select(*columns)

    days = ["station_id", "day"]
    touched = late_days.select(*days).unionByName(_changed_days(rebuilt, stored())).distinct().checkpoint()
    repaired = rebuilt.join(touched, days, "left_semi")
    station_keys = ["station_id", _PART]
    changed = repaired.select(*station_keys).unionByName(
        stored().join(touched, days, "left_semi").select(*station_keys)
    ).distinct().checkpoint()
    parts = changed.select(_PART).distinct()
    kept = only_partitions(stored(), _PART, parts).join(touched, days, "left_anti")
    replace_partitions(kept.unionByName(repaired).checkpoint(), live_path, _PART, parts)

    live = only_partitions(stored(), _PART, parts).join(changed, station_keys, "left_semi")
    hours = facts.hourly_rollup(live.where("hour_key_id is not null")).select(*facts.HOUR_COLUMNS)
    old = without_markers(spark.read.schema(hours.schema).parquet(hourly_path), [_PART]).select(*facts.HOUR_COLUMNS)
    kept = only_partitions(old, _PART, parts).join(changed, station_keys, "left_anti")
    replace_partitions(kept.unionByName(hours).checkpoint(), hourly_path, _PART, parts)
    return stored().join(touched, days, "left_semi")
