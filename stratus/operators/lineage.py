"""Where each landed line went, and how stored facts compare with the lines they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.bursts import sessionize_bucketed
from stratus.operators.facts import MEASURE_COLUMNS, RAIN
from stratus.operators.readings import classify

_BURST = ["station_id", "file_name", "burst_no"]
_EXACT = "decimal(38,12)"


def line_outcomes(lines: DataFrame) -> DataFrame:
    """One row per line (``seq``) of ``lines``: what became of it.

    ``copies`` counts the rows with that ``seq``.  A line is ``rejected`` for a
    ``reason``, ``loaded`` as part of the live row of its burst, or ``displaced``:
    another burst of its station has the same middle time, and the live table keeps
    the one of the later day file, then of the greater first ``seq``.
    """
    # shuffled first: else each task would sort its whole part of a file, though few lines have copies
    once = lines.repartition("seq").groupBy("seq").agg(
        F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("station_id", "file_name", "line")]
    )
    read = classify(once)
    rejected = read.filter(F.col("reason").isNotNull()).select(
        "seq", "station_id", "copies", F.lit("rejected").alias("outcome"), "reason",
        F.lit(None).cast("bigint").alias("burst_first_seq"), F.lit(None).cast("timestamp").alias("datetime"),
    )
    readings = sessionize_bucketed(read.filter(F.col("reason").isNull()))
    bursts = readings.groupBy(*_BURST, "day").agg(
        F.min_by("seq", "_ord").alias("burst_first_seq"), F.max(F.when(F.col("is_middle"), F.col("ts"))).alias("datetime")
    )
    kept = F.max(F.struct("day", "burst_first_seq")).over(Window.partitionBy("station_id", "datetime"))
    placed = bursts.select(
        *_BURST, "burst_first_seq", "datetime",
        F.when(kept["burst_first_seq"] == F.col("burst_first_seq"), "loaded").otherwise("displaced").alias("outcome"),
    )
    return rejected.unionByName(readings.drop("reason").join(placed, _BURST).select(
        "seq", "station_id", "copies", "outcome", F.lit(None).cast("string").alias("reason"), "burst_first_seq", "datetime"
    ))


def _same(a: Column, b: Column) -> Column:
    """Both null, or at most 0.005 apart as decimals."""
    close = F.abs(a.cast(_EXACT) - b.cast(_EXACT)) <= F.lit("0.005").cast(_EXACT)
    return (a.isNull() & b.isNull()) | F.coalesce(close, F.lit(False))


def archive_audit(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Compares stored live rows with ``rebuilt`` ones, by station and day of the burst.

    A rebuilt row agrees if exactly one stored row has its station and time, and
    that row has the same soil class, measures and rain.  A day needs no reload if all
    three counts are equal.  Days without a rebuilt row are left out: no line is
    there to check them against.
    """
    values = [*MEASURE_COLUMNS, "humidity_soil", RAIN]
    both = rebuilt.select("station_id", "datetime", F.struct(*values).alias("new"), F.lit(None).alias("old")).unionByName(
        stored.select("station_id", "datetime", F.lit(None).alias("new"), F.struct(*values).alias("old"))
    )

    def rain(side: str) -> Column:
        return F.sum(F.col(side)[RAIN].cast(_EXACT))

    times = both.groupBy("station_id", "datetime").agg(
        F.count("new").alias("news"), F.count("old").alias("olds"), F.max("new").alias("new"), F.max("old").alias("old"),
        rain("new").alias("new_rain"), rain("old").alias("old_rain"),
    )
    agrees = (F.col("news") == 1) & (F.col("olds") == 1) & F.col("new.humidity_soil").eqNullSafe(F.col("old.humidity_soil"))
    for c in (*MEASURE_COLUMNS, RAIN):
        agrees = agrees & _same(F.col(f"new.{c}"), F.col(f"old.{c}"))
    days = times.groupBy("station_id", F.to_date("datetime").alias("day")).agg(
        F.sum("news").alias("rebuilt_rows"), F.sum("olds").alias("stored_rows"), F.count_if(agrees).alias("agreeing_rows"),
        F.sum("new_rain").cast("double").alias("rebuilt_rain_mm"), F.sum("old_rain").cast("double").alias("stored_rain_mm"),
    )
    return days.filter(F.col("rebuilt_rows") > 0)
