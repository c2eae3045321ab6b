"""Daily health of stations and their radio links, and the rhythm of their bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.config import DEFAULT, EtlConfig
from stratus.operators.frames import payload
from stratus.operators.ordering import previous_row
from stratus.operators.readings import classify

_SIGNED = r"\A[+-]?[0-9]{1,9}\z"


def station_health_daily(lines: DataFrame, rained: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """One row per station and day file with a line.

    ``lines`` are pending lines, landed or held back, and ``rained`` the bursts made
    of them with their rain.  Delays count only for readings dated on their own day, so
    that a wrong clock doesn't look like a late landing.
    """
    once = lines.groupBy("seq").agg(
        F.first("station_id").alias("station_id"), F.first("file_name").alias("file_name"), F.first("line").alias("line"),
        F.max(F.when(F.col("src") == "raw", F.col("arrived_at"))).alias("landed_at"),
    )
    valid, on_day = F.col("reason").isNull(), F.to_date("ts") == F.col("day")
    delay = ((F.unix_micros("landed_at") - F.unix_micros("ts")) / 1_000_000).cast("bigint")
    days = classify(once, cfg).groupBy("station_id", "day").agg(
        F.count("*").alias("lines"), F.count_if(valid).alias("_valid"), F.count_if(valid & ~on_day).alias("_skewed"),
        F.max(F.when(valid & on_day, delay)).alias("max_delay_s"),
    )
    bursts = rained.groupBy("station_id", "day").agg((F.count_if(F.col("rain_mm").isNull()) / F.count("*")).alias("glitch_share"))
    return days.join(bursts, ["station_id", "day"], "left").select(
        "station_id", "day", "lines", (F.col("_valid") / F.col("lines")).alias("valid_share"), "glitch_share",
        F.when(F.col("_valid") > 0, F.col("_skewed") / F.col("_valid")).alias("clock_skew_share"), "max_delay_s",
    )


def radio_link_daily(frames: DataFrame) -> DataFrame:
    """One row per station and day with a frame; copies of a frame count once.

    A link frame is a received message that ends in signal strength and signal-to-noise
    ratio.  It lost bytes if the payload is not as long as the frame says.
    """
    once = frames.dropDuplicates(["seq"])
    text = F.col("frame").cast("string")
    fields = F.split(F.regexp_replace(text, r"[\r\n]+\z", ""), ",")
    parted = once.withColumn("_length", F.octet_length(payload(text))).withColumn("_f", F.when(F.is_valid_utf8(text) & text.startswith("+RCV="), fields))
    rssi, snr = F.get("_f", F.size("_f") - 2), F.get("_f", F.size("_f") - 1)
    link = F.coalesce((F.size("_f") >= 5) & rssi.rlike(_SIGNED) & snr.rlike(_SIGNED), F.lit(False))
    length = F.when(F.get("_f", F.lit(1)).rlike(r"\A[0-9]+\z"), F.get("_f", F.lit(1)).try_cast("decimal(38,0)"))
    whole = F.coalesce(length == F.col("_length"), F.lit(False))
    measured = parted.select(
        "station_id", F.to_date("received_at").alias("day"), link.alias("link"), F.when(link, rssi.try_cast("int")).alias("rssi"),
        F.when(link, snr.try_cast("int")).alias("snr"), (link & ~whole).alias("bad"),
    )
    return measured.groupBy("station_id", "day").agg(
        F.count("*").alias("frames"), F.count_if("link").alias("link_frames"), F.avg("rssi").alias("rssi_mean"), F.min("rssi").alias("rssi_min"),
        F.avg("snr").alias("snr_mean"), F.min("snr").alias("snr_min"), F.count_if("bad").alias("bad_length"),
    )


def burst_day_profile(bursts: DataFrame) -> DataFrame:
    """Means over each station's bursts that begin in the same hour of day.

    A gap runs from the end of the burst before, whatever its day; a station's first
    burst has none.
    """
    ordered = bursts.select("station_id", "first_ts", "last_ts", "readings", F.struct("first_ts", "first_seq").alias("place"))
    gaps = previous_row(ordered, ["station_id"], "place", ["last_ts"], F.to_date("first_ts"))

    def seconds(until: str, since: str):
        return (F.unix_micros(until) - F.unix_micros(since)) / 1_000_000

    return gaps.groupBy("station_id", F.hour("first_ts").alias("hour")).agg(
        F.count("*").alias("bursts"), F.avg("readings").alias("mean_readings"), F.avg(seconds("last_ts", "first_ts")).alias("mean_length_s"),
        F.avg(seconds("first_ts", "prev_last_ts")).alias("mean_gap_s"),
    )
