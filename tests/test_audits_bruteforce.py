"""Audits of the stored fact tables against plain-Python versions."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from stratus.plans import jobs
from stratus.sources.tables import read_table


def _cal_ok(key):
    try:
        d = dt.datetime.strptime(str(key), "%Y%m%d").date()
    except ValueError:
        return False
    return dt.date(2010, 1, 1) <= d <= dt.date(2099, 12, 31) and int(d.strftime("%Y%m%d")) == key


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def stores(request, spark, data_dir):
    base = os.path.join(data_dir, request.param)
    live = [r.asDict() for r in read_table(spark, base, "live_store").collect()]
    hour = [r.asDict() for r in read_table(spark, base, "hour_store").collect()]
    return spark, base, live, hour


def test_constraint_violations(stores):
    spark, base, live, hour = stores
    want = Counter()
    keys = Counter((r["station_id"], r["datetime"]) for r in live if r["datetime"] is not None)
    ids = Counter(r["live_key_id"] for r in live if r["live_key_id"] is not None)
    for r in live:
        row = (r["station_id"], r["datetime"], r["hour_key_id"], r["live_key_id"])
        for c in ["hour_key_id", "datetime", "hour", "time_key_id", "updated"]:
            if r[c] is None:
                want[("live_store", f"null_{c}", *row)] += 1
        if r["updated"] is not None and r["updated"] not in (0, 1):
            want[("live_store", "updated_check", *row)] += 1
        if (r["datetime"] is not None and keys[(r["station_id"], r["datetime"])] > 1) or \
                (r["live_key_id"] is not None and ids[r["live_key_id"]] > 1):
            want[("live_store", "duplicate_key", *row)] += 1
        if r["time_key_id"] is not None and not _cal_ok(r["time_key_id"]):
            want[("live_store", "orphan_day", *row)] += 1
    hkeys = Counter((r["station_id"], r["hour_key_id"]) for r in hour if r["hour_key_id"] is not None)
    for r in hour:
        row = (r["station_id"], r["datetime"], r["hour_key_id"], None)
        for c in ["hour_key_id", "datetime", "hour", "time_key_id"]:
            if r[c] is None:
                want[("hour_store", f"null_{c}", *row)] += 1
        if r["hour_key_id"] is not None and hkeys[(r["station_id"], r["hour_key_id"])] > 1:
            want[("hour_store", "duplicate_key", *row)] += 1
        if r["time_key_id"] is not None and not _cal_ok(r["time_key_id"]):
            want[("hour_store", "orphan_day", *row)] += 1
    got = Counter(tuple(r) for r in jobs.constraint_violations(spark, base).collect())
    assert got == want


def test_live_key_consistency(stores):
    spark, base, live, _ = stores
    want = {}
    for r in live:
        t = r["datetime"]
        expect = {"hour_key_id": int(t.strftime("%Y%m%d%H")), "hour": t.hour, "time_key_id": int(t.strftime("%Y%m%d"))}
        bad = [c for c in ("hour_key_id", "hour", "time_key_id") if r[c] is not None and r[c] != expect[c]]
        if bad:
            want[r["live_key_id"]] = ",".join(bad)
    got = {r.live_key_id: r.bad_columns for r in jobs.live_key_consistency(spark, base).collect()}
    assert got == want


def test_hour_store_drift_statuses(stores):
    spark, base, live, hour = stores
    live_keys = Counter((r["station_id"], r["hour_key_id"]) for r in live if r["hour_key_id"] is not None)
    hour_keys = Counter((r["station_id"], r["hour_key_id"]) for r in hour)
    got = {(r.station_id, r.hour_key_id): (r.status, r.live_rows, r.hour_rows)
           for r in jobs.hour_store_drift(spark, base).collect()}
    for k in set(live_keys) | set(hour_keys):
        if k not in hour_keys:
            assert got[k] == ("missing_hour", live_keys[k], 0)
        elif k not in live_keys:
            assert got[k] == ("orphan_hour", 0, hour_keys[k])
        elif hour_keys[k] > 1:
            assert got[k] == ("repeated_hour", live_keys[k], hour_keys[k])
        elif k in got:
            assert got[k][0] == "mismatch"
    # an hour recomputed from its live rows agrees with itself
    by_key = defaultdict(list)
    for r in live:
        if r["hour_key_id"] is not None:
            by_key[(r["station_id"], r["hour_key_id"])].append(r)
    refreshed = {(r.station_id, r.hour_key_id): r for r in jobs.hourly_refresh_plan(spark, base).collect()}
    for k, rows in by_key.items():
        if any(x["updated"] == 1 for x in rows):
            temps = [x["temp_c"] for x in rows if x["temp_c"] is not None]
            if temps:
                assert abs(refreshed[k].temp_c - sum(temps) / len(temps)) < 1e-9


def test_orphan_days(stores):
    spark, base, live, hour = stores
    want = Counter()
    for name, rows in (("live_store", live), ("hour_store", hour)):
        for r in rows:
            if r["time_key_id"] is not None and not _cal_ok(r["time_key_id"]):
                want[(name, r["time_key_id"])] += 1
    got = {(r.table_name, r.time_key_id): r.fact_rows for r in jobs.orphan_fact_days(spark, base).collect()}
    assert got == dict(want)
