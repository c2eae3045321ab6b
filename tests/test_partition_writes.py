"""Upserts, refreshes and cycles that empty a day partition or reach into another day."""

import datetime as dt
import tempfile

import pytest
from stratus.plans.upserts import create_fact_table, read_hourly, read_live, refresh_hourly_table, upsert_live_table
from stratus.session import shared_dir
from stratus.sources import schemas
from stratus.sources.partitions import replace_partitions

from helpers import empty

T = dt.datetime(2024, 1, 6, 10, 0, 10)


def _live(key, station, hour_key, t, day, temp=1.0, updated=0):
    return (key, station, hour_key, t, t.hour, day, temp, 1000.0, 50.0, 500.0, "suelo humedad baja", 0.0, updated)


def _hour(station, hour_key, day, temp=1.0):
    return (station, hour_key, T.replace(minute=0, second=0), 10, day, temp, 1000.0, 50.0, 500.0, "suelo humedad baja", 0.0)


def _folder():
    return tempfile.mkdtemp(prefix="stratus-test-parts-")


def _hours(spark, rows):
    return spark.createDataFrame(rows, "station_id long, hour_key_id int, datetime timestamp, hour int, time_key_id int, "
                                 "temp_c double, press_pa double, humidity_perc double, humidity_soil_raw double, "
                                 "humidity_soil string, rain_since_last_reading_mm double")


def test_upsert_replaces_a_row_stored_under_a_wrong_day(spark):
    shared_dir(spark)
    path = f"{_folder()}/live"
    create_fact_table(spark.createDataFrame([_live(1, 1, 2024010610, T, 20240105)], schemas.LIVE), path)
    upsert_live_table(spark, path, spark.createDataFrame([_live(5, 1, 2024010610, T, 20240106, 9.0)], schemas.LIVE))
    assert [(r.live_key_id, r.time_key_id, r.temp_c) for r in read_live(spark, path).collect()] == [(1, 20240106, 9.0)]


def test_refresh_replaces_an_hour_stored_under_a_wrong_day(spark):
    shared_dir(spark)
    live, hour = f"{_folder()}/live", f"{_folder()}/hour"
    create_fact_table(spark.createDataFrame([_live(1, 1, 2024010610, T, 20240106, 9.0, 1)], schemas.LIVE), live)
    create_fact_table(_hours(spark, [_hour(1, 2024010610, 20240105)]), hour)
    refresh_hourly_table(spark, live, hour)
    assert [(r.time_key_id, r.temp_c) for r in read_hourly(spark, hour).collect()] == [(20240106, 9.0)]
    assert [r.updated for r in read_live(spark, live).collect()] == [0]


def test_rows_outside_the_partitions_are_refused(spark):
    rows = spark.createDataFrame([(1, 20240106), (2, 20240107)], "x int, day int")
    with pytest.raises(ValueError):
        replace_partitions(rows, f"{_folder()}/t", "day", rows.where("x = 1"))


def _line(ts, ticks=1):
    return f"{ts},1000.0,20.0,20.0,50.0,500,{ticks}"
