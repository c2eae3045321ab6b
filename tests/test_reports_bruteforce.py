"""Daily, monthly, network and top-k reports against plain-Python versions."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from stratus.plans import jobs

RAIN = "rain_since_last_reading_mm"


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-6)


def _sum_known(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) if xs else None


def _mode(rows):
    counts, latest = defaultdict(int), {}
    for r in rows:
        c = r["humidity_soil"]
        counts[c] += 1
        latest[c] = max(latest.get(c, r["datetime"]), r["datetime"])
    return max(counts, key=lambda c: (counts[c], latest[c], c))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def live(request, spark, data_dir):
    base = os.path.join(data_dir, request.param)
    return spark, base, [r.asDict() for r in jobs.rebuild_live(spark, base).collect()]


def test_daily_station_summary(live):
    spark, base, rows = live
    groups = defaultdict(list)
    for r in rows:
        groups[(r["station_id"], r["time_key_id"])].append(r)
    got = {(r.station_id, r.time_key_id): r for r in jobs.daily_station_summary(spark, base).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        g = got[k]
        temps = [r["temp_c"] for r in rs]
        assert g.bursts == len(rs)
        assert (g.temp_min, g.temp_max) == (min(temps), max(temps))
        assert _close(g.temp_mean, sum(temps) / len(temps))
        assert _close(g.rain_mm, _sum_known(r[RAIN] for r in rs))
        assert g.null_rain_bursts == sum(r[RAIN] is None for r in rs)
        assert g.humidity_soil == _mode(rs)


def test_network_daily_summary(live):
    spark, base, rows = live
    days = defaultdict(list)
    for r in rows:
        days[r["time_key_id"]].append(r)
    got = {r.time_key_id: r for r in jobs.network_daily_summary(spark, base).collect()}
    assert set(got) == set(days)
    for k, rs in days.items():
        per = defaultdict(list)
        for r in rs:
            per[r["station_id"]].append(r[RAIN])
        sums = {s: _sum_known(v) for s, v in per.items()}
        known = {s: v for s, v in sums.items() if v is not None}
        wettest = min(known, key=lambda s: (-known[s], s)) if known else None
        g = got[k]
        assert (g.stations, g.bursts, g.wettest_station) == (len(per), len(rs), wettest)
        assert _close(g.rain_mm, _sum_known(r[RAIN] for r in rs))
        assert _close(g.temp_mean, sum(r["temp_c"] for r in rs) / len(rs))


def test_monthly_weekend_and_top(live):
    spark, base, rows = live
    in_cal = [r for r in rows if 20100101 <= r["time_key_id"] <= 20991231]
    months = defaultdict(list)
    for r in in_cal:
        months[(r["station_id"], r["time_key_id"] // 10000, r["time_key_id"] // 100 % 100)].append(r)
    got = {(r.station_id, r.year, r.month): r for r in jobs.monthly_rain_bilingual(spark, base).collect()}
    assert set(got) == set(months)
    for k, rs in months.items():
        assert got[k].bursts == len(rs)
        assert got[k].days_with_data == len({r["time_key_id"] for r in rs})
        assert _close(got[k].rain_mm, _sum_known(r[RAIN] for r in rs))

    daily = defaultdict(list)
    for r in in_cal:
        daily[(r["station_id"], r["time_key_id"])].append(r[RAIN])
    per_station = defaultdict(lambda: ([], []))
    for (sid, key), rains in daily.items():
        d = dt.datetime.strptime(str(key), "%Y%m%d").date()
        per_station[sid][d.weekday() >= 5].append(sum(x for x in rains if x is not None))
    got_w = {r.station_id: r for r in jobs.weekend_weekday_rain(spark, base).collect()}
    for sid, (wd, we) in per_station.items():
        g = got_w[sid]
        assert (g.weekend_days, g.weekday_days) == (len(we), len(wd))
        assert _close(g.weekend_mean_mm, sum(we) / len(we) if we else None)
        assert _close(g.weekday_mean_mm, sum(wd) / len(wd) if wd else None)

    monthly = defaultdict(dict)
    for r in rows:
        key = (r["datetime"].year, r["datetime"].month)
        monthly[key].setdefault(r["station_id"], []).append(r[RAIN])
    want = set()
    for (y, m), st in monthly.items():
        sums = {s: _sum_known(v) for s, v in st.items()}
        ranked = sorted(((s, v) for s, v in sums.items() if v is not None), key=lambda sv: (-sv[1], sv[0]))[:5]
        for i, (s, v) in enumerate(ranked, 1):
            want.add((y, m, i, s, round(v, 6)))
    got_t = {(r.year, r.month, r.rank, r.station_id, round(r.rain_mm, 6))
             for r in jobs.top_rain_stations_monthly(spark, base).collect()}
    assert got_t == want
