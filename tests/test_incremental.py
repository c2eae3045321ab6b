"""Incremental loads: split cycles, replays, hold-back and late lines."""

import datetime as dt
import tempfile

import pytest
from stratus.sources import schemas

from helpers import raw_frame
from test_golden_day import GOLDEN

JAN6 = dt.date(2024, 1, 6)
JAN7 = dt.date(2024, 1, 7)


def _golden(spark, idx):
    rows = [(i, 1, "2024_01_06.csv", dt.datetime(2024, 1, 6, 12), GOLDEN[i - 1]) for i in idx]
    return spark.createDataFrame(rows, schemas.RAW_LINES)


def _live(store):
    return sorted((r.datetime.time().isoformat(), r.temp_c, r.rain_since_last_reading_mm)
                  for r in store.live().collect())


DEFAULT_LIVE = [("10:00:10", 21.5, 0.2), ("10:20:10", 21.0, 2.0), ("11:05:10", 16.0, 0.3)]


@pytest.fixture(scope="module")
def ckpt(spark):
    from stratus.session import shared_dir
    shared_dir(spark)


@pytest.mark.parametrize("folder", ["odd"])
def test_table_jobs_match_their_plans(spark, data_dir, folder):
    import os

    from compare import rows_of_spark
    from stratus.plans import jobs

    base = os.path.join(data_dir, folder)
    assert rows_of_spark(jobs.live_upsert(spark, base))[1] == rows_of_spark(jobs.live_upsert_plan(spark, base))[1]
    assert rows_of_spark(jobs.hourly_refresh(spark, base))[1] == rows_of_spark(jobs.hourly_refresh_plan(spark, base))[1]
