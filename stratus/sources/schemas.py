"""Fixed schemas of the input and output tables.

Reading with a declared schema skips inference, keeps every job's types
stable and lets the parquet reader prune columns.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_LINES = _schema(
    ("seq", LongType()),
    ("station_id", LongType()),
    ("file_name", StringType()),
    ("landed_at", TimestampType()),
    ("line", StringType()),
)

HELD_LINES = _schema(
    ("seq", LongType()),
    ("station_id", LongType()),
    ("file_name", StringType()),
    ("held_at", TimestampType()),
    ("line", StringType()),
)

TICK_STATE = _schema(
    ("station_id", LongType()),
    ("last_ts", TimestampType()),
    ("last_tick", LongType()),
)

_FACT_MEASURES = (
    ("temp_c", DoubleType()),
    ("press_pa", DoubleType()),
    ("humidity_perc", DoubleType()),
    ("humidity_soil_raw", DoubleType()),
    ("humidity_soil", StringType()),
    ("rain_since_last_reading_mm", DoubleType()),
)

LIVE = _schema(
    ("live_key_id", LongType()),
    ("station_id", LongType()),
    ("hour_key_id", IntegerType()),
    ("datetime", TimestampType()),
    ("hour", IntegerType()),
    ("time_key_id", IntegerType()),
    *_FACT_MEASURES,
    ("updated", IntegerType()),
)

HOUR = _schema(
    ("station_id", LongType()),
    ("hour_key_id", IntegerType()),
    ("datetime", TimestampType()),
    ("hour", IntegerType()),
    ("time_key_id", IntegerType()),
    *_FACT_MEASURES,
)

RADIO_FRAMES = _schema(
    ("seq", LongType()),
    ("station_id", LongType()),
    ("received_at", TimestampType()),
    ("frame", BinaryType()),
)

READINGS = _schema(
    ("seq", LongType()),
    ("station_id", LongType()),
    ("day", DateType()),
    ("ts", TimestampType()),
    ("press", DoubleType()),
    ("temp1", DoubleType()),
    ("temp2", DoubleType()),
    ("hum", DoubleType()),
    ("soil", DoubleType()),
    ("ticks", LongType()),
)

BURST_EDGES = _schema(
    ("first_seq", LongType()),
    ("station_id", LongType()),
    ("day", DateType()),
    ("last_seq", LongType()),
    ("first_ts", TimestampType()),
    ("last_ts", TimestampType()),
    ("readings", LongType()),
    ("first_tick", LongType()),
    ("last_tick", LongType()),
    ("internal_glitch", BooleanType()),
)

TABLE_SCHEMAS = {
    "raw_lines": RAW_LINES,
    "held_lines": HELD_LINES,
    "tick_state": TICK_STATE,
    "live_store": LIVE,
    "hour_store": HOUR,
    "radio_frames": RADIO_FRAMES,
}
