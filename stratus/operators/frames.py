"""Radio frames to stamped payload lines (the receiver's work).

A frame is normally ``+RCV=addr,len,press,temp1,temp2,hum,soil,ticks,rssi,snr``
followed by a line end.  The payload drops the first two and the last two
comma-separated fields; nothing is trimmed, so a line end inside a dropped
field disappears with it.  Frames that are not valid UTF-8 are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def payload(text: Column) -> Column:
    """A frame's fields without the first two and the last two; empty if there are no others."""
    parts = F.split(text, ",")
    return F.array_join(F.slice(parts, 3, F.greatest(F.size(parts) - 4, F.lit(0))), ",")


def decode_frames(frames: DataFrame) -> DataFrame:
    """Adds ``status`` (ok / not_utf8), ``payload`` and ``line`` to each frame."""
    text = F.col("frame").cast("string")
    ok = F.is_valid_utf8(text)
    stamp = F.date_format("received_at", STAMP_FORMAT)
    return frames.select(
        "seq", "station_id", "received_at",
        F.when(ok, F.lit("ok")).otherwise(F.lit("not_utf8")).alias("status"),
        F.when(ok, payload(text)).alias("payload"),
    ).withColumn("line", F.concat(stamp, F.lit(","), F.col("payload")))


def frame_payloads(frames: DataFrame) -> DataFrame:
    return decode_frames(frames.dropDuplicates(["seq"]))


def frame_quality_daily(decoded: DataFrame) -> DataFrame:
    ok = F.col("status") == "ok"
    nfields = F.size(F.split("payload", ","))
    empty = ok & (F.col("payload") == "")
    full = ok & (F.col("payload") != "") & (nfields == 6)
    short = ok & (F.col("payload") != "") & (nfields != 6)
    return decoded.groupBy("station_id", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(~ok, 1)).alias("not_utf8"),
        F.count(F.when(empty, 1)).alias("empty_payload"),
        F.count(F.when(short, 1)).alias("short_payload"),
        F.count(F.when(full, 1)).alias("full_payload"),
    )


def landing_lines(decoded: DataFrame) -> DataFrame:
    """Lines to land: valid UTF-8 frames (empty payloads too) with their day file."""
    return decoded.filter(F.col("status") == "ok").select(
        "seq", "station_id",
        F.concat(F.date_format("received_at", "yyyy_MM_dd"), F.lit(".csv")).alias("file_name"),
        "line",
        "received_at",
    )
