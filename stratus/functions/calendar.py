"""The calendar dimension: one row per day with English and Spanish names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spanish month names, January first, lower case as stored in the dimension.
MONTHS_ES = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)
# Spanish day names, Monday first, capitalized and without accents as stored.
DAYS_ES = ("Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo")

# Default range of the dimension: [start, stop)
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_STOP = dt.date(2100, 1, 1)

CALENDAR_COLUMNS = [
    "time_key_id", "date", "year", "month", "month_name", "month_nombre",
    "day", "day_name", "day_nombre", "week", "weekend_flag",
]


def date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START,
                   stop: dt.date = CALENDAR_STOP) -> DataFrame:
    """Days in ``[start, stop)``; its size is fixed by the range, not the data."""
    n_days = (stop - start).days
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    months = F.array(*[F.lit(m) for m in MONTHS_ES])
    days = F.array(*[F.lit(x) for x in DAYS_ES])
    return (
        spark.range(n_days, numPartitions=1)
        .select(d.alias("date"))
        .select(
            F.date_format("date", "yyyyMMdd").cast("int").alias("time_key_id"),
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.date_format("date", "MMMM").alias("month_name"),
            F.get(months, F.month("date") - 1).alias("month_nombre"),
            F.dayofmonth("date").alias("day"),
            F.date_format("date", "EEEE").alias("day_name"),
            F.get(days, F.weekday("date")).alias("day_nombre"),
            F.weekofyear("date").alias("week"),
            F.dayofweek("date").isin(1, 7).cast("int").alias("weekend_flag"),
        )
    )


def calendar_days(spark: SparkSession) -> DataFrame:
    """Day keys of the default calendar, marked for broadcast (32,872 rows)."""
    return F.broadcast(date_dimension(spark).select("time_key_id"))
