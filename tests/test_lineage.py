"""Line outcomes, the audit of stored rows and repaired clocks over small tables made up for the tests."""

import datetime as dt

from stratus.operators.clocks import repair_reset_clocks
from stratus.operators.lineage import archive_audit, line_outcomes
from stratus.plans.pipeline import Pipeline
from stratus.sources import schemas
from helpers import empty, raw_frame

T = dt.datetime(2024, 1, 6)


def _line(time, soil="500"):
    return f"{time},1000.0,20.0,20.0,50.0,{soil},1"


def _pipeline(spark, raw):
    return Pipeline(spark, raw=raw, held=empty(spark, schemas.HELD_LINES), state=empty(spark, schemas.TICK_STATE))


def test_every_line_has_one_outcome(spark):
    raw = raw_frame(spark, [
        _line("2024-01-06T10:00:00"), _line("2024-01-06T10:00:05"), "err", _line("2024-01-06T12:00:00"),
        ("2024_01_07.csv", _line("2024-01-06T10:00:05")),  # a later day file with a burst of the same time
        _line("2024-01-06T12:00:00", "-1"),
    ])
    p = _pipeline(spark, raw.union(raw.filter("seq in (2, 3)")))
    found = {r.seq: tuple(r)[2:] for r in line_outcomes(p.lines).collect()}
    same = T.replace(hour=10, second=5)
    assert found == {
        1: (1, "displaced", None, 1, same), 2: (2, "displaced", None, 1, same), 3: (2, "rejected", "parse", None, None),
        4: (1, "loaded", None, 4, T.replace(hour=12)), 5: (1, "loaded", None, 5, same), 6: (1, "rejected", "range", None, None),
    }
    live = {r.live_key_id for r in p.live.collect()}
    assert live == {row[3] for row in found.values() if row[1] == "loaded"}


def test_lines_are_shuffled_before_they_are_grouped(spark):
    p = _pipeline(spark, raw_frame(spark, [_line("2024-01-06T10:00:00")]))
    plan = line_outcomes(p.lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate(") < plan.rindex("Exchange hashpartitioning(seq#")


def test_means_keep_all_decimals(spark):
    raw = raw_frame(spark, [_line("2024-01-06T10:00:00", "399.9999999"), _line("2024-01-06T11:00:00", "0.0050000001")])
    found = [(r.humidity_soil_raw, r.humidity_soil) for r in _pipeline(spark, raw).bursts.orderBy("first_seq").collect()]
    assert found == [(400.0, "suelo seco"), (0.01, "suelo seco")]


def test_stored_days_against_rebuilt_ones(spark):
    schema = ("station_id long, datetime timestamp, temp_c double, press_pa double, humidity_perc double, humidity_soil_raw double, "
              "humidity_soil string, rain_since_last_reading_mm double")

    def row(hours, rain, temp=20.0):
        return 1, T + dt.timedelta(hours=hours), temp, 1000.0, 50.0, 500.0, "suelo seco", rain

    rebuilt = [row(1, 0.1), row(2, None), row(3, 0.2), row(4, 0.3), row(30, None), row(60, 1.0)]
    stored = [row(1, 0.1, 20.005), row(2, 0.0), row(3, 0.2), row(3, 0.2), row(4, 0.3, 20.006), row(60, 1.0), row(90, 5.0)]
    found = archive_audit(spark.createDataFrame(rebuilt, schema), spark.createDataFrame(stored, schema)).collect()
    assert {r.day.day: tuple(r)[2:] for r in found} == {6: (4, 5, 1, 0.6, 0.8), 7: (1, 0, 0, None, None), 8: (1, 1, 1, 1.0, 1.0)}


def test_reset_clocks(spark):
    def reading(seq, station, ts, landed):
        return seq, station, T.date(), ts, landed

    second = dt.timedelta(seconds=1)
    noon, reset = T.replace(hour=12), dt.datetime(2000, 1, 1, 0, 5)
    rows = [reading(i, 1, noon, noon + delay * second) for i, delay in enumerate((10, 20, 90))]
    rows += [reading(5, 1, reset, noon), reading(6, 1, reset, T + 15 * second), reading(7, 2, reset, T + dt.timedelta(days=3)),
             reading(8, 2, T - dt.timedelta(days=1), noon)]  # a day off, but within the calendar
    table = spark.createDataFrame(rows, "seq long, station_id long, day date, ts timestamp, landed_at timestamp")
    found = {r.seq: r for r in repair_reset_clocks(table).collect()}
    assert len(found) == len(rows) and found[8].ts == rows[-1][3] and found[8].stamped_ts is None
    end = T + dt.timedelta(days=1) - second
    assert {s: (found[s].not_before, found[s].ts, found[s].not_after, found[s].stamped_ts) for s in (5, 6, 7)} == {
        5: (noon - 90 * second, noon - 20 * second, noon - 10 * second, reset), 6: (T, T, T + 5 * second, reset), 7: (T, end, end, reset),
    }
