"""Radio frames: payload extraction, quality counts and append-once landing."""

import datetime as dt
import pathlib
import tempfile

from stratus.operators import frames as FR
from stratus.sources import schemas

T = dt.datetime(2024, 1, 6, 10, 0, 0, 123456)


def _frames(spark, items):
    rows = [(i + 1, 7, T + dt.timedelta(seconds=i), b) for i, b in enumerate(items)]
    return spark.createDataFrame(rows, schemas.RADIO_FRAMES)


ITEMS = [
    b"+RCV=1,20,1000,20,21,50,390,10,-60,40",
    b"+READY",
    b"21,50,390,10,-60,40",
    bytes([0xFF, 0xFE]),
    b"+RCV=58088,31,1004.9,16.6,16.7,54.1,876,30857,-33,-1\r\n",
]


def test_payloads(spark):
    got = {r.seq: (r.status, r.payload, r.line) for r in FR.frame_payloads(_frames(spark, ITEMS)).collect()}
    assert got[1] == ("ok", "1000,20,21,50,390,10", "2024-01-06T10:00:00,1000,20,21,50,390,10")
    assert got[2] == ("ok", "", "2024-01-06T10:00:01,")
    assert got[3][1] == "390,10"
    assert got[4] == ("not_utf8", None, None)
    assert got[5][1] == "1004.9,16.6,16.7,54.1,876,30857"


def test_quality_counts_add_up(spark):
    (row,) = FR.frame_quality_daily(FR.frame_payloads(_frames(spark, ITEMS))).collect()
    assert (row.frames, row.not_utf8, row.empty_payload, row.short_payload, row.full_payload) == (5, 1, 1, 1, 2)
