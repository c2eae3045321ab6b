"""Audits of the stored fact tables against the star schema's rules.

Parquet enforces no key, not-null, check or foreign-key constraint, so these
queries report the violations instead.  Repeated keys are found by an
aggregate (map-side combined) and joined back only for the repeated keys, so
a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.facts import MEASURE_COLUMNS, RAIN, day_key, hour_key, hourly_rollup

LIVE_NOT_NULL = ["hour_key_id", "datetime", "hour", "time_key_id", "updated"]
HOUR_NOT_NULL = ["hour_key_id", "datetime", "hour", "time_key_id"]
_OUT = ["table_name", "rule", "station_id", "datetime", "hour_key_id", "live_key_id"]


def _repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys (without nulls) that occur in more than one row, with their count."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def _flag_repeated(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    rep = _repeated(df, keys).select(*keys, F.lit(True).alias(flag))
    return df.join(rep, keys, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, violated rule) by exploding the failing rule names."""
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    live_key = F.col("live_key_id") if "live_key_id" in df.columns else F.lit(None).cast("bigint")
    return df.select(
        F.lit(table).alias("table_name"), F.explode(names).alias("rule"),
        "station_id", "datetime", "hour_key_id", live_key.alias("live_key_id"),
    )


def constraint_violations(live: DataFrame, hour: DataFrame, calendar_keys: DataFrame) -> DataFrame:
    cal = F.broadcast(calendar_keys.select("time_key_id", F.lit(True).alias("_in_cal")))

    lv = _flag_repeated(live, ["station_id", "datetime"], "_dup_key")
    lv = _flag_repeated(lv, ["live_key_id"], "_dup_id").join(cal, "time_key_id", "left")
    live_rules = [(f"null_{c}", F.col(c).isNull()) for c in LIVE_NOT_NULL] + [
        ("updated_check", F.col("updated").isNotNull() & ~F.col("updated").isin(0, 1)),
        ("duplicate_key", F.col("_dup_key") | F.col("_dup_id")),
        ("orphan_day", F.col("time_key_id").isNotNull() & F.col("_in_cal").isNull()),
    ]
    hv = _flag_repeated(hour, ["station_id", "hour_key_id"], "_dup_key").join(cal, "time_key_id", "left")
    hour_rules = [(f"null_{c}", F.col(c).isNull()) for c in HOUR_NOT_NULL] + [
        ("duplicate_key", F.col("_dup_key")),
        ("orphan_day", F.col("time_key_id").isNotNull() & F.col("_in_cal").isNull()),
    ]
    return _rules(lv, "live_store", live_rules).unionByName(_rules(hv, "hour_store", hour_rules)).select(*_OUT)


def orphan_fact_days(live: DataFrame, hour: DataFrame, calendar_keys: DataFrame) -> DataFrame:
    cal = F.broadcast(calendar_keys.select("time_key_id"))

    def count(df, name):
        return (
            df.filter(F.col("time_key_id").isNotNull())
            .groupBy("time_key_id").agg(F.count(F.lit(1)).alias("fact_rows"))
            .join(cal, "time_key_id", "left_anti")
            .select(F.lit(name).alias("table_name"), "time_key_id", "fact_rows")
        )

    return count(live, "live_store").unionByName(count(hour, "hour_store"))


def duplicate_fact_keys(live: DataFrame, hour: DataFrame) -> DataFrame:
    lv = _repeated(live, ["station_id", "datetime"]).select(
        F.lit("live_store").alias("table_name"), "station_id",
        F.date_format("datetime", "yyyy-MM-dd HH:mm:ss").alias("key_text"), "copies",
    )
    hv = _repeated(hour, ["station_id", "hour_key_id"]).select(
        F.lit("hour_store").alias("table_name"), "station_id",
        F.col("hour_key_id").cast("string").alias("key_text"), "copies",
    )
    return lv.unionByName(hv)


def live_key_consistency(live: DataFrame) -> DataFrame:
    checks = [
        ("hour_key_id", hour_key(F.col("datetime"))),
        ("hour", F.hour("datetime")),
        ("time_key_id", day_key(F.col("datetime"))),
    ]
    bad = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(expected), F.lit(c)) for c, expected in checks
    ]))
    return live.select("live_key_id", "station_id", "datetime", bad.alias("_bad")).filter(
        F.size("_bad") > 0
    ).select("live_key_id", "station_id", "datetime", F.array_join("_bad", ",").alias("bad_columns"))


def changed_hours(live: DataFrame) -> DataFrame:
    return (
        live.filter((F.col("updated") == 1) & F.col("hour_key_id").isNotNull())
        .groupBy("station_id", "hour_key_id")
        .agg(F.count(F.lit(1)).alias("changed_rows"))
    )


def hour_store_drift(live: DataFrame, hour: DataFrame, tolerance: float = 0.005) -> DataFrame:
    keys = ["station_id", "hour_key_id"]
    measures = MEASURE_COLUMNS + [RAIN]
    recomputed = hourly_rollup(live).select(*keys, "humidity_soil", *measures)
    live_counts = live.filter(F.col("hour_key_id").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("live_rows")
    )
    ref = recomputed.join(live_counts, keys, "inner")
    stored = hour.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hour_rows"),
        F.first(F.struct("humidity_soil", *measures)).alias("h"),
    )
    both = ref.join(stored, keys, "full_outer")
    differs = ~F.col("humidity_soil").eqNullSafe(F.col("h.humidity_soil"))
    for m in measures:
        a, b = F.col(m), F.col(f"h.{m}")
        differs = differs | (a.isNull() != b.isNull()) | (
            a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(tolerance))
        )
    status = (
        F.when(F.col("hour_rows").isNull(), F.lit("missing_hour"))
        .when(F.col("live_rows").isNull(), F.lit("orphan_hour"))
        .when(F.col("hour_rows") > 1, F.lit("repeated_hour"))
        .when(differs, F.lit("mismatch"))
    )
    return both.select(
        *keys, status.alias("status"),
        F.coalesce(F.col("live_rows"), F.lit(0)).alias("live_rows"),
        F.coalesce(F.col("hour_rows"), F.lit(0)).alias("hour_rows"),
    ).filter(F.col("status").isNotNull())
