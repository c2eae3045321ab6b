"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from stratus.sources import schemas

DAY0 = dt.datetime(2024, 1, 6)


def raw_frame(spark, lines, station_id=1, file_name="2024_01_06.csv", start_seq=1, landed_at=None):
    """raw_lines rows; ``lines`` holds strings or ``(file_name, line)`` pairs."""
    rows = []
    for i, item in enumerate(lines):
        fname, line = item if isinstance(item, tuple) else (file_name, item)
        rows.append((start_seq + i, station_id, fname, landed_at or dt.datetime(2024, 1, 7), line))
    return spark.createDataFrame(rows, schemas.RAW_LINES)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def tick_lines(spec: str, day: dt.datetime = DAY0):
    """``(file_name, line)`` pairs from ``seconds:ticks`` items, fixed measures."""
    out = []
    for item in spec.split():
        sec, tick = item.split(":")
        ts = day + dt.timedelta(seconds=int(sec))
        out.append((f"{ts:%Y_%m_%d}.csv", f"{ts:%Y-%m-%dT%H:%M:%S},1000.0,20.0,20.0,50.0,500,{tick}"))
    return out
