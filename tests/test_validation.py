"""Validation reasons for single-line changes of a good line."""

import pytest
from pyspark.sql import functions as F

from stratus.plans.pipeline import Pipeline
from stratus.sources import schemas

from helpers import empty, raw_frame

GOOD = ["2024-01-06T10:00:00", "1000.0", "20.0", "21.0", "50.0", "390", "10"]


def _with(pos=None, value=None, fields=None):
    f = list(fields or GOOD)
    if pos is not None:
        f[pos] = value
    return ",".join(f)


CASES = [
    ("on bounds", ",".join(["2024-01-06T10:00:00", "500", "-30", "55", "0", "10000", "0"]), None),
    ("upper press bound", _with(1, "2000"), None),
    ("eighth field", _with() + ",-60", None),
    ("spaces around numbers", _with(1, " 1000.0 "), None),
    ("tab and CR around the line", "\t" + _with() + "\r\n", None),
    ("exponent", _with(1, "1.0e3"), None),
    ("press low", _with(1, "499.9"), "range"),
    ("press high", _with(1, "2000.1"), "range"),
    ("temp1 low", _with(2, "-30.1"), "range"),
    ("temp2 high", _with(3, "55.1"), "range"),
    ("hum low", _with(4, "-0.1"), "range"),
    ("hum high", _with(4, "100.1"), "range"),
    ("soil low", _with(5, "-1"), "range"),
    ("soil high", _with(5, "10001"), "range"),
    ("ticks negative", _with(6, "-1"), "range"),
    ("inf", _with(2, "inf"), "range"),
    ("nan", _with(2, "nan"), "range"),
    ("NaN upper case", _with(3, "NaN"), "range"),
    ("ticks decimal", _with(6, "12.0"), "parse"),
    ("hum text", _with(4, "err"), "parse"),
    ("replacement char", _with(2, "11.0�"), "parse"),
    ("double suffix", _with(1, "1000.5d"), "parse"),
    ("six fields", ",".join(GOOD[:6]), "parse"),
    ("blank", "", "parse"),
    ("semicolons", ";".join(GOOD), "parse"),
    ("empty field", _with(2, ""), "parse"),
    ("impossible date", _with(0, "2024-02-30T00:00:00"), "timestamp"),
    ("date only", _with(0, "2024-01-06"), "timestamp"),
    ("space separator", _with(0, "2024-01-06 10:00:00"), "timestamp"),
    ("bad time and bad pressure", _with(1, "499.9", fields=[ "bad-time", *GOOD[1:]]), "range"),
    ("year 2000 clock reset", _with(0, "2000-01-01T00:05:00"), None),
]


@pytest.fixture(scope="module")
def reasons(spark):
    lines = [c[1] for c in CASES]
    p = Pipeline(spark, raw=raw_frame(spark, lines), held=empty(spark, schemas.HELD_LINES),
                 state=empty(spark, schemas.TICK_STATE))
    got = {r.seq: r.reason for r in p.classified.select("seq", "reason").collect()}
    valid = {r.seq for r in p.valid.collect()}
    rejected = {r.seq for r in p.rejects.collect()}
    return got, valid, rejected


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_reason(reasons, i):
    got, valid, rejected = reasons
    seq = i + 1
    assert got[seq] == CASES[i][2]
    assert (seq in valid) == (CASES[i][2] is None)
    assert (seq in rejected) == (CASES[i][2] is not None)


def test_copies_count_once(spark):
    df = raw_frame(spark, [_with(), _with()]).withColumn("seq", F.lit(7).cast("bigint"))
    p = Pipeline(spark, raw=df, held=empty(spark, schemas.HELD_LINES), state=empty(spark, schemas.TICK_STATE))
    assert p.valid.count() == 1
