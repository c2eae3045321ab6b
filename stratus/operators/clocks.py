"""Times of readings that a receiver stamped after its clock had been reset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.calendar import CALENDAR_START, CALENDAR_STOP


def repair_reset_clocks(readings: DataFrame) -> DataFrame:
    """``readings`` with the likely time in ``ts`` where the clock had been reset.

    ``readings`` are valid readings with ``landed_at``, one row per ``seq``.  A clock
    counts as reset if it shows a day outside the calendar.  Such a reading is taken to have landed as
    fast as the station's other readings of that day file, dated on their own day:
    ``not_before`` and ``not_after`` follow from their slowest and fastest landing,
    ``ts`` from their median one, all within the day.  Without such readings, ``ts``
    is the landing time, or the end of the day that is nearer to it.  ``stamped_ts``
    holds the time as written; these three columns are null for all other readings.
    """
    day = F.to_date("ts")
    reset = (day < F.lit(CALENDAR_START)) | (day >= F.lit(CALENDAR_STOP))
    landed, stamped = F.unix_micros("landed_at"), F.unix_micros("ts")
    delays = readings.filter(day == F.col("day")).groupBy("station_id", "day").agg(
        F.min(landed - stamped).alias("_fastest"), F.max(landed - stamped).alias("_slowest"),
        F.percentile_approx(landed - stamped, 0.5).alias("_usual"),
    )
    start = F.unix_micros(F.col("day").cast("timestamp"))
    end = start + F.lit((24 * 3600 - 1) * 1_000_000)

    def within_day(micros: Column) -> Column:
        return F.timestamp_micros(F.least(F.greatest(micros, start), end))

    repaired = readings.filter(reset).join(delays, ["station_id", "day"], "left").select(
        *[c for c in readings.columns if c != "ts"], F.col("ts").alias("stamped_ts"),
        within_day(F.coalesce(landed - F.col("_slowest"), start)).alias("not_before"),
        within_day(F.coalesce(landed - F.col("_fastest"), end)).alias("not_after"),
        within_day(landed - F.coalesce("_usual", F.lit(0))).alias("ts"),
    )
    return readings.filter(~reset).unionByName(repaired, allowMissingColumns=True)
