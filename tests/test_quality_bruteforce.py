"""Data-quality reports and frame decoding against plain-Python versions."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from stratus.plans import jobs
from stratus.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_station_quality_and_landing(spark, base):
    raw = [r.asDict() for r in read_table(spark, base, "raw_lines").collect()]
    reasons = {r.seq: r.reason for r in jobs.quarantined_lines(spark, base).collect()}
    valid = {r.seq: r for r in jobs.valid_readings(spark, base).collect()}
    rows, seqs = defaultdict(int), defaultdict(set)
    landed = {}
    for r in raw:
        day = dt.datetime.strptime(r["file_name"], "%Y_%m_%d.csv").date()
        rows[(r["station_id"], day)] += 1
        seqs[(r["station_id"], day)].add(r["seq"])
        landed[r["seq"]] = r["landed_at"]
    got = {(r.station_id, r.day): r for r in jobs.station_quality_daily(spark, base).collect()}
    assert set(got) == set(rows)
    for k, n in rows.items():
        lines = seqs[k]
        rejected = sum(s in reasons for s in lines)
        g = got[k]
        assert (g.rows_landed, g.lines, g.valid, g.rejected, g.replayed_rows) == (
            n, len(lines), len(lines) - rejected, rejected, n - len(lines))
        assert abs(g.reject_share - rejected / len(lines)) < 1e-12

    delays = defaultdict(list)
    for s, la in landed.items():
        if s in valid:
            v = valid[s]
            delays[(v.station_id, v.day)].append(int((la.replace(tzinfo=None) - v.ts).total_seconds()))
    got_d = {(r.station_id, r.day): (r.readings, r.max_delay_s, r.late_readings)
             for r in jobs.landing_delay_daily(spark, base).collect()}
    assert got_d == {k: (len(v), max(v), sum(x > 86400 for x in v)) for k, v in delays.items()}


def test_reading_level_reports(spark, base):
    valid = [r.asDict() for r in jobs.valid_readings(spark, base).collect()]
    skew = {(r["seq"], (r["ts"].date() - r["day"]).days) for r in valid if r["ts"].date() != r["day"]}
    assert {(r.seq, r.days_off) for r in jobs.clock_skew_readings(spark, base).collect()} == skew

    groups = defaultdict(list)
    for r in valid:
        groups[(r["station_id"], r["ts"], r["press"], r["temp1"], r["temp2"], r["hum"], r["soil"], r["ticks"])].append(r["seq"])
    dups = {(min(s), k[0], k[1], len(s)) for k, s in groups.items() if len(s) > 1}
    assert {tuple(r) for r in jobs.duplicate_readings(spark, base).collect()} == dups

    days = defaultdict(list)
    for r in valid:
        days[(r["station_id"], r["day"])].append(abs(Decimal(repr(r["temp1"])) - Decimal(repr(r["temp2"]))))
    got = {(r.station_id, r.day): r for r in jobs.sensor_disagreement(spark, base).collect()}
    for k, diffs in days.items():
        g = got[k]
        assert g.readings == len(diffs)
        assert g.max_abs_diff == float(max(diffs))
        assert g.over_2c == sum(d > 2 for d in diffs)
        assert abs(g.mean_abs_diff - float(sum(diffs) / len(diffs))) < 1e-9


def test_frame_quality(spark, base):
    frames = {r.seq: r for r in read_table(spark, base, "radio_frames").collect()}
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in frames.values():
        k = (r.station_id, r.received_at.date())
        c = want[k]
        c[0] += 1
        try:
            text = bytes(r.frame).decode("utf-8")
        except UnicodeDecodeError:
            c[1] += 1
            continue
        parts = text.split(",")
        payload = ",".join(parts[2:-2]) if len(parts) > 4 else ""
        if payload == "":
            c[2] += 1
        elif len(payload.split(",")) != 6:
            c[3] += 1
        else:
            c[4] += 1
    got = {(r.station_id, r.day): [r.frames, r.not_utf8, r.empty_payload, r.short_payload, r.full_payload]
           for r in jobs.frame_quality_daily(spark, base).collect()}
    assert got == dict(want)
