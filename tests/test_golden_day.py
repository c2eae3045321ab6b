"""A nine-line day traced by hand, in default and legacy-compatible modes."""

import datetime as dt

import pytest

from stratus.config import DEFAULT
from stratus.operators import facts
from stratus.plans.pipeline import Pipeline
from stratus.sources import schemas

from helpers import empty, raw_frame

GOLDEN = [
    "2024-01-06T10:00:00,1000.0,20.0,21.0,50.0,390,10",
    "2024-01-06T10:00:10,1002.0,22.0,23.0,52.0,400,12",
    "2024-01-06T10:00:15,",
    "2024-01-06T10:20:00,1004.0,18.0,20.0,60.0,800,15",
    "2024-01-06T10:20:10,1006.0,20.0,22.0,62.0,810,20",
    "2024-01-06T10:20:20,1008.0,22.0,24.0,64.0,820,32",
    "2024-01-06T10:20:30,499.9,22.0,24.0,64.0,820,32",
    "2024-01-06T11:05:00,1010.0,15.0,15.0,70.0,1200,2",
    "2024-01-06T11:05:10,1012.0,17.0,17.0,72.0,1200,5",
]


def _pipeline(spark, cfg=DEFAULT):
    return Pipeline(
        spark, cfg=cfg, raw=raw_frame(spark, GOLDEN),
        held=empty(spark, schemas.HELD_LINES), state=empty(spark, schemas.TICK_STATE),
    )


def _t(h, m, s=0):
    return dt.datetime(2024, 1, 6, h, m, s)


def test_rejects(spark):
    rej = {r.seq: r.reason for r in _pipeline(spark).rejects.collect()}
    assert rej == {3: "parse", 7: "range"}


def test_default_live_and_hourly(spark):
    p = _pipeline(spark)
    live = sorted(
        (r.datetime, r.temp_c, r.press_pa, r.humidity_perc, r.humidity_soil_raw, r.humidity_soil,
         r.rain_since_last_reading_mm, r.hour_key_id, r.time_key_id)
        for r in p.live.collect()
    )
    assert live == [
        (_t(10, 0, 10), 21.5, 1001.0, 51.0, 395.0, "suelo seco", 0.2, 2024010610, 20240106),
        (_t(10, 20, 10), 21.0, 1006.0, 62.0, 810.0, "suelo humedad media", 2.0, 2024010610, 20240106),
        (_t(11, 5, 10), 16.0, 1011.0, 71.0, 1200.0, "suelo humedad alta", 0.3, 2024010611, 20240106),
    ]
    hours = sorted(
        (r.datetime, r.temp_c, r.press_pa, r.humidity_perc, r.humidity_soil_raw, r.humidity_soil,
         r.rain_since_last_reading_mm)
        for r in p.hourly.select(*facts.HOUR_COLUMNS).collect()
    )
    assert hours == [
        (_t(10, 0), 21.25, 1003.5, 56.5, 602.5, "suelo humedad media", pytest.approx(2.2)),
        (_t(11, 0), 16.0, 1011.0, 71.0, 1200.0, "suelo humedad alta", 0.3),
    ]


def test_as_written_live_and_hourly(spark):
    p = _pipeline(spark, DEFAULT.as_written())
    live = sorted(
        (r.datetime, r.temp_c, r.press_pa, r.humidity_perc, r.humidity_soil_raw, r.humidity_soil,
         r.rain_since_last_reading_mm)
        for r in p.live.collect()
    )
    assert live == [
        (_t(10, 0, 10), 21.5, 1001.0, 51.0, 395.0, "suelo seco", 0.0),
        (_t(10, 20, 20), 22.0, 1007.0, 63.0, 815.0, "suelo humedad media", 1.0),
        (_t(11, 5, 10), 17.0, 1012.0, 72.0, 1200.0, "suelo humedad alta", 0.0),
    ]
    hours = sorted(
        (r.datetime, r.temp_c, r.press_pa, r.humidity_perc, r.humidity_soil_raw, r.humidity_soil,
         r.rain_since_last_reading_mm)
        for r in p.hourly.collect()
    )
    assert hours == [
        (_t(10, 0), 21.75, 1004.0, 57.0, 605.0, "suelo humedad media", 1.0),
        (_t(11, 0), 17.0, 1012.0, 72.0, 1200.0, "suelo humedad alta", 0.0),
    ]
