"""Starting a store, loading its history and repairing stored tables."""

import datetime as dt
import os

import pytest
from stratus.plans.store_repair import read_quarantine, repair_store
from stratus.plans.upserts import create_fact_table, read_hourly, read_live
from stratus.session import new_run_dir
from stratus.sources import schemas


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def _live(key, time, *, station=1, hour_key=None, day_key=None, temp=1.0, updated=0):
    hour = int(f"{time:%Y%m%d%H}") if hour_key is None else hour_key
    return (key, station, hour, time, time.hour, day_key or int(f"{time:%Y%m%d}"), temp, 1000.0, 50.0, 500.0, "suelo humedad baja", 0.1, updated)


def _hour(time, *, station=1, temp=9.0):
    return (station, int(f"{time:%Y%m%d%H}"), time, time.hour, int(f"{time:%Y%m%d}"), temp, 1000.0, 50.0, 500.0, "suelo seco", None)


T = dt.datetime(2024, 1, 5, 10, 30)
MISFILED = 20240105  # the row is of the next day
LIVE = [
    _live(1, T, temp=1.0), _live(7, T, temp=3.0), _live(4, T, temp=2.0),  # three loads of one burst
    _live(2, T + dt.timedelta(minutes=20), hour_key=2024010511, updated=1),
    _live(3, T + dt.timedelta(days=1), day_key=MISFILED),
    _live(5, dt.datetime(2000, 1, 1, 0, 5)),
    _live(6, dt.datetime(2024, 2, 1, 3, 0), station=2, updated=2),
]
HOURS = [
    _hour(dt.datetime(2024, 1, 5, 10)), _hour(dt.datetime(2024, 1, 5, 12)), _hour(dt.datetime(2024, 1, 9, 7)),
    _hour(dt.datetime(2024, 1, 9, 7), temp=8.0), _hour(dt.datetime(1999, 1, 9, 7)),
]


@pytest.fixture
def tables(spark):
    return spark.createDataFrame(LIVE, schemas.LIVE), spark.createDataFrame(HOURS, schemas.HOUR)


def test_repair_keeps_the_last_load_and_finds_nothing_twice(spark, tables):
    run = new_run_dir(spark, "repair")
    paths = [f"{run}/{name}" for name in ("live", "hourly", "quarantine")]
    for table, path in zip(tables, paths):
        create_fact_table(table, path)
    repair_store(spark, *paths)
    live = {r.live_key_id: r for r in read_live(spark, paths[0]).collect()}
    assert sorted(live) == [2, 3, 6, 7]
    assert (live[2].hour_key_id, live[3].time_key_id, live[7].temp_c) == (2024010510, 20240106, 3.0)
    assert all(r.updated == 0 for r in live.values())
    hours = {(r.station_id, r.hour_key_id): r.temp_c for r in read_hourly(spark, paths[1]).collect()}
    assert hours == {(1, 2024010510): 2.0, (1, 2024010610): 1.0, (2, 2024020103): 1.0, (1, 2024010907): 9.0}
    removed = sorted((r.source, r.reason) for r in read_quarantine(spark, paths[2]).collect())
    assert removed == [
        ("hourly", "no_live_rows"), ("hourly", "outside_calendar"), ("hourly", "repeated_key"),
        ("live", "outside_calendar"), ("live", "repeated_key"), ("live", "repeated_key"),
    ]
    before = [sorted(map(str, read(spark, p).collect())) for read, p in zip((read_live, read_hourly, read_quarantine), paths)]
    data = {f: t for f, t in _files(run).items() if f.endswith(".parquet")}
    repair_store(spark, *paths)
    assert [sorted(map(str, read(spark, p).collect())) for read, p in zip((read_live, read_hourly, read_quarantine), paths)] == before
    after = _files(run)
    assert all(after.get(f) == t for f, t in data.items())
