"""Health reports against plain Python over small tables; the frames are made up for the tests."""

import datetime as dt

import pytest

from stratus.operators.health import burst_day_profile, radio_link_daily, station_health_daily
from stratus.plans.pipeline import Pipeline
from stratus.sources import schemas
from helpers import empty, raw_frame

T = dt.datetime(2024, 1, 6, 10)


def test_station_health(spark):
    good = "2024-01-06T10:00:{:02d},1000.0,20.0,20.0,50.0,500,{}"
    lines = [good.format(0, 5), good.format(5, 5), "err", "2024-01-05T10:00:00,1000.0,20.0,20.0,50.0,500,9000", ("2024_01_08.csv", "x")]
    raw = raw_frame(spark, lines, landed_at=dt.datetime(2024, 1, 6, 11))
    p = Pipeline(spark, raw=raw.union(raw), held=empty(spark, schemas.HELD_LINES), state=empty(spark, schemas.TICK_STATE))
    found = {r.day.day: tuple(r)[2:] for r in station_health_daily(p.lines, p.rained).collect()}
    assert found == {6: (4, 0.75, 0.0, pytest.approx(1 / 3), 3600), 8: (1, 0.0, None, None, None)}


def test_radio_links(spark):
    frames = [
        b"+RCV=1,11,1000.0,20.0,-70,9\r\n", b"+RCV=1,99,1000.0,20.0,-90,-3\r\n", b"+RCV=1,x,1000.0,+5,07", b"+OK\r\n", b"\xff+RCV=1,4,abcd,-1,2",
        b"RCV=1,4,abcd,-1,2", b"+RCV=1,4,abcd,-1,2.5", b"+RCV=1,4,-1,2",
    ]
    rows = [(i, 1, T, bytearray(f)) for i, f in enumerate(frames)]
    found = radio_link_daily(spark.createDataFrame(rows + rows[:2], schemas.RADIO_FRAMES)).collect()
    assert [tuple(r)[2:] for r in found] == [(8, 3, pytest.approx(-155 / 3), -90, pytest.approx(13 / 3), -3, 2)]


def test_burst_profile_looks_back_over_days(spark):
    bursts = [(1, 0, 30, 4), (2, 600, 600, 1), (3, 86_400 + 60, 86_400 + 80, 2), (4, 3600, 3610, 3)]
    rows = [(7, seq, T + dt.timedelta(seconds=a), T + dt.timedelta(seconds=b), n) for seq, a, b, n in bursts]
    found = burst_day_profile(spark.createDataFrame(rows, "station_id long, first_seq long, first_ts timestamp, last_ts timestamp, readings long"))
    assert {r.hour: tuple(r)[2:] for r in found.collect()} == {
        10: (3, pytest.approx(7 / 3), pytest.approx(50 / 3), pytest.approx((570 + 86_460 - 3610) / 2)), 11: (1, 3.0, 10.0, 3000.0),
    }
