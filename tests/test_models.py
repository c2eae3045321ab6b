"""Learned checks: planted sensor faults are flagged; the rain model beats the base rate."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from stratus.operators.models import sensor_faults
from stratus.plans import jobs
from stratus.plans.pipeline import Pipeline
from stratus.sources import schemas

from helpers import empty, raw_frame


def _bursts_lines(n, stuck_from=None, spike_at=None):
    """One reading per burst, 20 minutes apart, with a slowly varying signal (made up for the test)."""
    out = []
    t0 = dt.datetime(2024, 1, 6)
    for i in range(n):
        ts = t0 + dt.timedelta(minutes=20 * i)
        temp = 10 + (i % 7) * 0.5
        hum = 60 + (i % 5)
        if stuck_from is not None and i >= stuck_from:
            hum = 61.3
        press = 1010 + (i % 3) * 0.4
        if spike_at is not None and i == spike_at:
            press = 1990.0
        out.append((f"{ts:%Y_%m_%d}.csv",
                    f"{ts:%Y-%m-%dT%H:%M:%S},{press},{temp},{temp + 0.1},{hum},{500 + i % 11},{i}"))
    return out


def test_planted_faults_are_flagged(spark):
    lines = _bursts_lines(60, stuck_from=40, spike_at=20)
    p = Pipeline(spark, raw=raw_frame(spark, lines), held=empty(spark, schemas.HELD_LINES),
                 state=empty(spark, schemas.TICK_STATE))
    flags = sensor_faults(p.bursts).collect()
    faults = {(r.fault, r.datetime) for r in flags}
    t0 = dt.datetime(2024, 1, 6)
    assert ("outlier_press_pa", t0 + dt.timedelta(minutes=20 * 20)) in faults
    stuck = sorted(t for f, t in faults if f == "stuck_humidity_perc")
    assert stuck and stuck[0] == t0 + dt.timedelta(minutes=20 * 45)
    assert not any(f == "stuck_humidity_perc" and t < t0 + dt.timedelta(minutes=20 * 45) for f, t in faults)


def test_rain_model_beats_base_rate_on_held_out_hours(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    everything = jobs.rain_nowcast(spark, base).cache()
    assert everything.count() == jobs.hourly_facts(spark, base).count()
    assert everything.filter("rain_prob is null").count() == 0 and everything.filter("actual is null").count() > 0
    scored = everything.filter("held_out and actual is not null")
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("acc"),
        F.avg(F.col("actual").cast("double")).alias("rate"),
    ).first()
    assert stats.n > 100
    assert stats.acc >= max(stats.rate, 1 - stats.rate)


def _soil_hours(spark, hours, soil):
    """Hourly rows of one station with the soil value ``soil(hour)``, made up for the test."""
    rows = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), float(soil(h)), 0.0) for h in hours]
    return spark.createDataFrame(rows, "station_id long, datetime timestamp, humidity_soil_raw double, rain_since_last_reading_mm double")


def test_soil_forecast_learns_the_past_only(spark):
    from stratus.operators.models import soil_forecast

    def wave(h):
        return 700 + 300 * math.sin(h / 35)

    split, cut = dt.datetime(2024, 1, 26), 24 * 30
    found = {r.datetime: r for r in soil_forecast(_soil_hours(spark, range(24 * 40), wave), split).collect()}
    known = [r for r in found.values() if r.actual is not None]
    assert len(found) == 24 * 15 and len(known) == 24 * 14
    assert sum(abs(r.forecast - r.actual) for r in known) < 0.5 * sum(abs(r.current - r.actual) for r in known)
    other = soil_forecast(_soil_hours(spark, range(24 * 40), lambda h: wave(h) if h < cut else 9_999), split).collect()
    early = [r for r in other if r.datetime < dt.datetime(2024, 1, 1) + dt.timedelta(hours=cut)]
    assert early and all(abs(r.forecast - found[r.datetime].forecast) < 1e-6 for r in early)


def test_soil_forecast_without_a_past(spark):
    from stratus.operators.models import soil_forecast

    found = soil_forecast(_soil_hours(spark, [0, 24], lambda h: 500 + h), dt.datetime(2023, 1, 1)).orderBy("datetime").collect()
    assert [(r.forecast, r.forecast_class, r.actual) for r in found] == [(500.0, "suelo humedad baja", 524.0), (524.0, "suelo humedad baja", None)]
