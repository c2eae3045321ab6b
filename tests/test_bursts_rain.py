"""Burst and rain edge cases: gaps, resets, glitches, baselines, midnight."""

import datetime as dt
import re

import pytest

from stratus.operators import bursts as B
from stratus.plans.pipeline import Pipeline
from stratus.sources import schemas

from helpers import DAY0, empty, raw_frame, tick_lines

CASES = [
    ("rising", "0:10 10:12 20:15", [(10, 3, 0.5)]),
    ("small reset", "0:10 10:2 20:5", [(10, 3, 0.3)]),
    ("largest step", "0:0 10:1000", [(10, 2, 100.0)]),
    ("glitch up", "0:0 10:1001", [(10, 2, None)]),
    ("glitch down", "0:1500 10:0", [(10, 2, None)]),
    ("fresh baseline", "0:10 10799:15", [(0, 1, 0.0), (10799, 1, 0.5)]),
    ("stale baseline", "0:10 10800:15", [(0, 1, 0.0), (10800, 1, 0.0)]),
    ("zero baseline", "0:10 600:0 1200:4", [(0, 1, 0.0), (600, 1, 0.0), (1200, 1, 0.4)]),
    ("internal glitch skipped", "0:10 600:12 610:5000 1200:15",
     [(0, 1, 0.0), (610, 2, None), (1200, 1, 0.5)]),
    ("reset between bursts", "0:5000 600:3 1200:5", [(0, 1, 0.0), (600, 1, None), (1200, 1, 0.2)]),
    ("gaps 99 100 101", "0:1 99:1 199:1 300:1", [(99, 2, 0.0), (199, 1, 0.0), (300, 1, 0.0)]),
    ("midnight", "86395:10 86405:12", [(86395, 1, 0.0), (86405, 1, 0.2)]),
    ("long chain", "0:1 90:1 180:1 270:1", [(180, 4, 0.0)]),
    ("out of order", "0:1 20:1 10:1 30:1", [(20, 4, 0.0)]),
    ("isolated", "0:1 200:1 400:1 410:1", [(0, 1, 0.0), (200, 1, 0.0), (410, 2, 0.0)]),
]


def _run(spark, spec):
    p = Pipeline(
        spark, raw=raw_frame(spark, tick_lines(spec)),
        held=empty(spark, schemas.HELD_LINES), state=empty(spark, schemas.TICK_STATE),
    )
    got = sorted(
        (int((r.datetime - DAY0).total_seconds()), r.readings, r.rain_mm) for r in p.rained.collect()
    )
    return got


@pytest.mark.parametrize("name,spec,expected", CASES, ids=[c[0] for c in CASES])
def test_case(spark, name, spec, expected):
    got = _run(spark, spec)
    assert len(got) == len(expected)
    for (t, n, mm), (et, en, emm) in zip(got, expected):
        assert (t, n) == (et, en)
        if emm is None:
            assert mm is None
        else:
            assert mm == pytest.approx(emm)


def test_state_baseline(spark):
    state = spark.createDataFrame([(1, DAY0 - dt.timedelta(hours=1), 5)], schemas.TICK_STATE)
    p = Pipeline(
        spark, raw=raw_frame(spark, tick_lines("0:10 10:12")),
        held=empty(spark, schemas.HELD_LINES), state=state,
    )
    (row,) = p.rained.collect()
    assert (row.baseline_from, row.baseline_tick, row.rain_mm) == ("state", 5, pytest.approx(0.7))


def test_state_edge_orders_before_burst_at_same_time(spark):
    # a state saved at the very time of a burst's last reading is not "before" it
    state = spark.createDataFrame([(1, DAY0 + dt.timedelta(seconds=10), 5)], schemas.TICK_STATE)
    p = Pipeline(
        spark, raw=raw_frame(spark, tick_lines("0:10 10:12")),
        held=empty(spark, schemas.HELD_LINES), state=state,
    )
    (row,) = p.rained.collect()
    assert row.baseline_from == "own"


def test_bucketed_sessions_match_whole_day_windows(spark):
    # bursts crossing hour boundaries, a long chain, ties within a second and copies
    spec = "3590:1 3600:2 3690:3 3785:4 3800:5 7199:6 7200:9 7300:9 7300:10 86390:11"
    lines = tick_lines(spec) + tick_lines("3600:2")
    raw = raw_frame(spark, lines).union(raw_frame(spark, tick_lines("3590:1")))
    p = Pipeline(spark, raw=raw, held=empty(spark, schemas.HELD_LINES), state=empty(spark, schemas.TICK_STATE))
    simple = B.burst_table(B.sessionize(B.cluster_by_day(p.readings)))
    bucketed = B.burst_table(B.sessionize_bucketed(p.readings))
    assert sorted(map(tuple, simple.collect())) == sorted(map(tuple, bucketed.collect()))


def test_bursts_of_readings_match_whole_day_windows_and_read_the_lines_once(spark):
    # a burst over an hour's end, one that fills a whole hour, ones that just miss the next hour's, and copies
    chain = " ".join(f"{t}:{t // 90}" for t in range(7150, 14500, 90))
    spec = f"3400:1 3500:1 3590:2 3600:3 3690:1 3785:4 3885:5 7050:6 {chain} 17900:200 18000:201 21599:202 21600:1500 86390:11"
    raw = raw_frame(spark, tick_lines(spec)).union(raw_frame(spark, tick_lines("3400:1")))
    p = Pipeline(spark, raw=raw, held=empty(spark, schemas.HELD_LINES), state=empty(spark, schemas.TICK_STATE))
    simple = B.burst_table(B.sessionize(B.cluster_by_day(p.readings)))
    assert sorted(map(tuple, p.bursts.collect())) == sorted(map(tuple, simple.collect()))
    assert p.bursts.columns == simple.columns
    assert p.bursts._jdf.queryExecution().optimizedPlan().toString().count("Union") == 1


def test_copies_are_found_in_the_sorted_readings(spark):
    lines = tick_lines("0:1 5:2 5:3 9:4")
    raw = raw_frame(spark, lines)
    p = Pipeline(spark, raw=raw.unionByName(raw), with_held=False, with_state=False)
    for bursts in (p.bursts, B.burst_table(p.sessions), B.burst_table(B.sessionize(B.cluster_by_day(p.readings)))):
        assert [(r["readings"], r["pos_ticks"]) for r in bursts.collect()] == [(4, 3)]
        # a hash table of all readings would take more memory than their sort
        plan = bursts._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"Aggregate\(keys=\[[^\]]*\bseq#", plan)


def test_means_are_exact_whatever_the_number_of_places(spark):
    values = ["1000.02999", "1000"]  # to four places, their mean would be rounded up
    lines = [("2024_01_06.csv", f"2024-01-06T00:10:0{i},{v},20.0,20.1,50,500,1") for i, v in enumerate(values)]
    p = Pipeline(spark, raw=raw_frame(spark, lines), with_held=False, with_state=False)
    for bursts in (p.bursts, B.burst_table(p.sessions)):
        assert [(r["press_pa"], r["temp_c"]) for r in bursts.collect()] == [(1000.01, 20.05)]
