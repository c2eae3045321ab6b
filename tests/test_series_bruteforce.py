"""Time-series and report queries against plain-Python versions over collected rows."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from stratus.plans import jobs

H = dt.timedelta(hours=1)
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def data(request, spark, data_dir):
    base = os.path.join(data_dir, request.param)
    hourly = [r.asDict() for r in jobs.hourly_facts(spark, base).collect()]
    live = [r.asDict() for r in jobs.rebuild_live(spark, base).collect()]
    return spark, base, hourly, live


def _by_station(rows, key="datetime"):
    out = defaultdict(list)
    for r in rows:
        out[r["station_id"]].append(r)
    for v in out.values():
        v.sort(key=lambda r: r[key])
    return out


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


def test_rain_events(data):
    spark, base, hourly, _ = data
    want = set()
    for sid, rows in _by_station(hourly).items():
        run = []
        for r in rows + [None]:
            wet = r is not None and (r["rain_since_last_reading_mm"] or 0) > 0
            if wet and run and r["datetime"] - run[-1]["datetime"] == H:
                run.append(r)
                continue
            if run:
                peak = max(run, key=lambda x: (x["rain_since_last_reading_mm"], -x["datetime"].timestamp()))
                want.add((sid, run[0]["datetime"], run[-1]["datetime"], len(run),
                          round(sum(x["rain_since_last_reading_mm"] for x in run), 6), peak["datetime"]))
            run = [r] if wet else []
    got = {(r.station_id, r.start_hour, r.end_hour, r.hours, round(r.rain_mm, 6), r.peak_hour)
           for r in jobs.rain_events(spark, base).collect()}
    assert got == want


def test_rolling_and_tendency(data):
    spark, base, hourly, _ = data
    roll = {(r.station_id, r.hour_key_id): r.rain_24h_mm for r in jobs.rolling_24h_rain(spark, base).collect()}
    tend = {(r.station_id, r.hour_key_id): r.press_change_3h for r in jobs.pressure_tendency(spark, base).collect()}
    for sid, rows in _by_station(hourly).items():
        at = {r["datetime"]: r for r in rows}
        for r in rows:
            window = [x["rain_since_last_reading_mm"] for x in rows
                      if r["datetime"] - 23 * H <= x["datetime"] <= r["datetime"]
                      and x["rain_since_last_reading_mm"] is not None]
            assert _close(roll[(sid, r["hour_key_id"])], sum(window) if window else None)
            prev = at.get(r["datetime"] - 3 * H)
            want = None if prev is None or prev["press_pa"] is None else r["press_pa"] - prev["press_pa"]
            assert _close(tend[(sid, r["hour_key_id"])], want)


def test_missing_hours_and_interpolation(data):
    spark, base, hourly, _ = data
    rows_in_cal = [r for r in hourly if 20100101 <= r["time_key_id"] <= 20991231]
    want_missing = set()
    for sid, rows in _by_station(rows_in_cal).items():
        have = {r["datetime"] for r in rows}
        t = rows[0]["datetime"]
        while t <= rows[-1]["datetime"]:
            if t not in have:
                want_missing.add((sid, t))
            t += H
    got_missing = {(r.station_id, r.hour_start) for r in jobs.missing_hours(spark, base).collect()}
    assert got_missing == want_missing

    want_fill = {}
    for sid, rows in _by_station(hourly).items():
        for a, b in zip(rows, rows[1:]):
            gap = int((b["datetime"] - a["datetime"]) / H)
            if 1 < gap <= 6:
                for k in range(1, gap):
                    want_fill[(sid, a["datetime"] + k * H)] = a["temp_c"] + (b["temp_c"] - a["temp_c"]) * k / gap
    got_fill = {(r.station_id, r.datetime): r.temp_c for r in jobs.hourly_temperature_interpolated(spark, base).collect()}
    assert set(got_fill) == set(want_fill)
    assert all(_close(got_fill[k], want_fill[k]) for k in want_fill)


def test_dry_spells_and_latest(data):
    spark, base, _, live = data
    days = defaultdict(list)
    for r in live:
        days[(r["station_id"], r["time_key_id"])].append(r["rain_since_last_reading_mm"])
    dry = defaultdict(list)
    for (sid, key), rains in days.items():
        if all(x is not None and x == 0 for x in rains):
            d = dt.datetime.strptime(str(key), "%Y%m%d").date()
            dry[sid].append(d)
    want = {}
    for sid, ds in dry.items():
        ds.sort()
        best, start, prev = None, None, None
        for d in ds + [None]:
            if d is not None and prev is not None and d - prev == dt.timedelta(days=1):
                prev = d
                continue
            if start is not None:
                n = (prev - start).days + 1
                if best is None or n > best[2]:
                    best = (start, prev, n)
            start = prev = d
        want[sid] = best
    got = {r.station_id: (r.start_day, r.end_day, r.days) for r in jobs.dry_spells(spark, base).collect()}
    assert got == want

    latest = {r.station_id: r for r in jobs.station_latest_state(spark, base).collect()}
    for sid, rows in _by_station(live).items():
        last = rows[-1]
        assert latest[sid].datetime == last["datetime"]
        gap = None if len(rows) == 1 else int((last["datetime"] - rows[-2]["datetime"]).total_seconds())
        assert latest[sid].gap_s == gap


def test_outages(data):
    spark, base, _, _ = data
    valid = [r.asDict() for r in jobs.valid_readings(spark, base).collect()]
    valid = [r for r in valid if dt.date(2010, 1, 1) <= r["ts"].date() <= dt.date(2099, 12, 31)]
    want = set()
    for sid, rows in _by_station(valid, key="ts").items():
        rows.sort(key=lambda r: (r["ts"], r["seq"]))
        for a, b in zip(rows, rows[1:]):
            gap = int((b["ts"] - a["ts"]).total_seconds())
            if gap >= 3600:
                want.add((sid, a["ts"], b["ts"], gap))
    got = {(r.station_id, r.gap_start, r.gap_end, r.gap_s) for r in jobs.station_outages(spark, base).collect()}
    assert got == want


def test_soil_class_transitions(data):
    spark, base, _, live = data
    want = set()
    for sid, rows in _by_station(live).items():
        for a, b in zip(rows, rows[1:]):
            if a["humidity_soil"] != b["humidity_soil"]:
                want.add((sid, b["datetime"], a["humidity_soil"], b["humidity_soil"]))
    got = {(r.station_id, r.datetime, r.from_class, r.to_class) for r in jobs.soil_class_transitions(spark, base).collect()}
    assert got == want
