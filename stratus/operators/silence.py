"""Silences of stations: no line landed, valid or not, for a given time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _gap(until, since):
    return F.unix_micros(until) - F.unix_micros(since)


def landing_spans(landings: DataFrame, silence_s: int) -> DataFrame:
    """First and last landing of each station in each stretch of ``silence_s``.

    No silence fits inside a stretch, so these few rows tell them all, however many
    lines a station sends.
    """
    stretch = F.floor(F.unix_micros("landed_at") / F.lit(silence_s * 1_000_000))
    return landings.groupBy("station_id", stretch.alias("stretch")).agg(
        F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at")
    )


def last_heard(spans: DataFrame) -> DataFrame:
    return spans.groupBy("station_id").agg(F.max("last_at").alias("landed_at"))


def silence_alerts(spans: DataFrame, clock: dt.datetime | None, before: dt.datetime | None, silence_s: int) -> DataFrame:
    """Silences that ended, with ``back_at``, and those that last at ``clock``, without.

    Silences that lasted at ``before`` already, the clock of an earlier call, are
    reported again only when they end.
    """
    least = F.lit(silence_s * 1_000_000)
    order = Window.partitionBy("station_id").orderBy("stretch")
    ended = spans.select("station_id", F.lag("last_at").over(order).alias("silent_from"), F.col("first_at").alias("back_at"))
    lasting = last_heard(spans).select("station_id", F.col("landed_at").alias("silent_from"), F.lit(None).cast("timestamp").alias("back_at"))
    known = F.coalesce(_gap(F.lit(before).cast("timestamp"), "silent_from") >= least, F.lit(False))
    found = ended.filter(_gap("back_at", "silent_from") >= least).unionByName(
        lasting.filter((_gap(F.lit(clock).cast("timestamp"), "silent_from") >= least) & ~known)
    )
    alert_at = F.timestamp_micros(F.unix_micros("silent_from") + least)
    return found.select("station_id", "silent_from", alert_at.alias("alert_at"), "back_at")
