"""The sequential rain chain and the approximate estimates against exact versions."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.plans import jobs
from stratus.plans.pipeline import Pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("max_age", [10800, 3])
def test_rain_chain_matches_a_plain_scan(spark, data_dir, folder, max_age):
    base = os.path.join(data_dir, folder)
    p = Pipeline(spark, base)
    bursts = [r.asDict() for r in p.bursts.select(
        "first_seq", "station_id", "last_ts", "last_seq", "first_tick", "last_tick", "internal_glitch", "pos_ticks"
    ).collect()]
    state = {}
    for r in p.tick_state.collect():
        if r.last_tick is not None:
            state[r.station_id] = (r.last_ts, r.last_tick)
    want = {}
    by_station = defaultdict(list)
    for b in bursts:
        by_station[b["station_id"]].append(b)
    for sid, rows in by_station.items():
        rows.sort(key=lambda b: (b["last_ts"], b["last_seq"]))
        s = state.get(sid)
        for b in rows:
            L = b["last_ts"]
            fresh = s is not None and s[0] < L and (L - s[0]).total_seconds() < max_age
            base_tick = s[1] if fresh else b["first_tick"]
            between = b["first_tick"] - base_tick
            if b["internal_glitch"] or abs(between) > 1000:
                mm = None
            else:
                mm = (max(between, 0) + b["pos_ticks"]) / 10
            want[b["first_seq"]] = (base_tick, mm)
            if mm is not None and b["last_tick"] != 0:
                s = (L, b["last_tick"])
    got = {r.first_seq: (r.baseline_tick, r.rain_mm) for r in jobs.as_written_rain_chain(spark, base, max_age).collect()}
    assert set(got) == set(want)
    bad = [k for k in want if got[k][0] != want[k][0] or
           not ((got[k][1] is None and want[k][1] is None) or
                (got[k][1] is not None and want[k][1] is not None and abs(got[k][1] - want[k][1]) < 1e-9))]
    assert not bad, [(k, got[k], want[k]) for k in bad[:5]]


@pytest.fixture(scope="module")
def valid_rows(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    return base, [r.asDict() for r in jobs.valid_readings(spark, base).collect()]


def test_approx_station_counts(spark, valid_rows):
    base, rows = valid_rows
    exact = defaultdict(set)
    for r in rows:
        exact[r["day"]].add(r["station_id"])
    got = {r.day: r.stations_est for r in jobs.approx_daily_station_counts(spark, base).collect()}
    assert set(got) == set(exact)
    for day, est in got.items():
        n = len(exact[day])
        assert abs(est - n) <= max(0.05 * n, 1)


def test_approx_quantiles(spark, valid_rows):
    base, rows = valid_rows
    groups = defaultdict(list)
    for r in rows:
        groups[(r["station_id"], r["day"])].append((r["temp1"] + r["temp2"]) / 2)
    for r in jobs.approx_temp_quantiles(spark, base).collect():
        vals = sorted(groups[(r.station_id, r.day)])
        n = len(vals)
        assert r.readings == n
        for q, got in ((0.5, r.temp_p50), (0.9, r.temp_p90)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-9]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_sampled_reject_rate_is_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    daily = jobs.station_quality_daily(spark, base).groupBy("day").agg(
        F.sum("lines").alias("lines"), F.sum("rejected").alias("rejected")
    )
    exact = {r.day: (r.lines, r.rejected) for r in daily.collect()}
    for r in jobs.sampled_reject_rate(spark, base, 0.1, 42).collect():
        n, rej = exact[r.day]
        if 0.1 * n < 100:
            continue
        p = rej / n
        bound = 4 * math.sqrt(p * (1 - p) / (0.1 * n)) + 2 / (0.1 * n)
        assert abs(r.reject_share_est - p) <= bound


def test_top_reject_stations(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    counts = Counter(r.station_id for r in jobs.quarantined_lines(spark, base).collect())
    got = {r.station_id: r.rejects_est for r in jobs.approx_top_reject_stations(spark, base).collect()}
    want = dict(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10])
    assert got == want
