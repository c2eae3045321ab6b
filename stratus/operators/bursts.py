"""Transmission bursts: sessionization of each station's readings of a day.

A station transmits a handful of readings seconds apart, then goes quiet.
Readings of one station and day file, ordered by ``(ts, seq)``, form one
burst as long as each follows the previous one by less than ``gap_seconds``;
a gap of ``gap_seconds`` or more opens a new burst.  Bursts never span two
day files, however long they chain.

Plan shape: one shuffle clusters readings by ``(station_id, file_name)``; the
copy removal, the two window passes and the burst aggregate all reuse that
clustering, so no further exchange is needed.  Nothing collects a burst into
an array: positions come from window functions, means from exact decimal sums.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stratus.config import DEFAULT, EtlConfig

_DAY_KEYS = ["station_id", "file_name"]
# wide enough for every decimal place that a measure as a double keeps
_DEC = "decimal(30,16)"
_PARTS = 10_000
_SUMS = {"temp": ["temp1", "temp2"], "press": ["press"], "hum": ["hum"], "soil": ["soil"]}


def cluster_by_day(readings: DataFrame) -> DataFrame:
    """Co-locate each station's day file (one shuffle) and drop line copies there."""
    return _without_copies(readings.repartition(*_DAY_KEYS), _DAY_KEYS)


def _without_copies(readings: DataFrame, keys: list[str]) -> DataFrame:
    """One reading per ``seq``, which has one time.

    Copies are neighbours in the order that the bursts need anyway, so that
    no hash table of all readings is built beside the sort.
    """
    before = F.lag("seq").over(Window.partitionBy(*keys).orderBy("ts", "seq"))
    return readings.withColumn("_copy", F.coalesce(before == F.col("seq"), F.lit(False))).filter(~F.col("_copy")).drop("_copy")


def sessionize(readings: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Tag each reading with its burst.

    Adds ``burst_no`` (1, 2, ... within the station's day file), ``pos``
    (0-based position inside the burst), ``n`` (burst size), ``step`` (tick
    change from the previous reading of the same burst, null for the first)
    and the common session columns ``_ord`` (order inside the burst),
    ``is_first`` and ``is_middle``.  Expects one row per ``seq`` and a
    ``file_name`` column.  Each station's day file is one window partition;
    ``sessionize_bucketed`` splits it into hours.
    """
    day_order = Window.partitionBy(*_DAY_KEYS).orderBy("ts", "seq")
    prev_ts = F.lag("ts").over(day_order)
    opens = prev_ts.isNull() | (
        F.unix_micros("ts") - F.unix_micros(prev_ts) >= F.lit(cfg.gap_seconds * 1_000_000)
    )
    tagged = readings.withColumn("_opens", opens.cast("int")).withColumn(
        "burst_no",
        F.sum("_opens").over(day_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    if cfg.drop_burst_head:
        # the legacy loader lost the reading that opened every burst after
        # the first one of a day file
        tagged = tagged.filter((F.col("_opens") == 0) | (F.col("burst_no") == 1))
    burst_order = Window.partitionBy(*_DAY_KEYS, "burst_no").orderBy("ts", "seq")
    whole_burst = burst_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        tagged.drop("_opens")
        .withColumn("pos", F.row_number().over(burst_order) - 1)
        .withColumn("n", F.count(F.lit(1)).over(whole_burst))
        .withColumn("step", F.col("ticks") - F.lag("ticks").over(burst_order))
        .withColumn("_ord", F.col("pos"))
        .withColumn("is_first", F.col("pos") == 0)
        .withColumn("is_middle", F.col("pos") == F.floor(F.col("n") / 2))
    )


def as_written(c: str) -> Column:
    """The decimal number that a measure was parsed from."""
    return F.col(c).cast(_DEC)


def _exact_sums(measures: dict[str, list[str]]) -> list[Column]:
    """Sums of measures as written, each in two columns that ``_add_up`` puts together.

    Nearly all measures have at most four decimal places: those are summed as whole
    ten-thousandths, much faster than decimals.  The others are summed as decimals.
    """
    out = []
    for name, columns in measures.items():
        whole = [F.floor(F.col(c) * _PARTS + 0.5) for c in columns]
        fits = reduce(and_, (w / F.lit(float(_PARTS)) == F.col(c) for w, c in zip(whole, columns)))
        out += [
            F.sum(F.when(fits, reduce(add, whole))).alias(f"_w_{name}"),
            F.sum(F.when(~fits, reduce(add, map(as_written, columns)))).alias(f"_s_{name}"),
        ]
    return out


def _add_up(name: str) -> Column:
    whole = F.coalesce(f"_w_{name}", F.lit(0)).cast("decimal(20,0)") * F.lit(Decimal(1) / _PARTS)
    return (whole + F.coalesce(f"_s_{name}", F.lit(0).cast("decimal(38,16)"))).cast("decimal(38,16)").alias(f"_s_{name}")


def soil_class(soil_sum: Column, count: Column, cfg: EtlConfig = DEFAULT) -> Column:
    """Class of the exact mean ``soil_sum / count``, compared without rounding."""
    expr = None
    for brk, label in zip(cfg.soil_breaks, cfg.soil_labels):
        cond = soil_sum < F.lit(brk).cast("decimal(10,2)") * count.cast("int")  # small types leave the sum its places
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(cfg.soil_labels[-1]))


def _mean2(total: Column, count: Column) -> Column:
    """Exact decimal mean rounded half to even to 2 decimals, as a double."""
    return F.bround(total / count.cast("decimal(20,0)"), 2).cast("double")


def burst_table(sessions: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """One row per burst: its edges, glitch flag, tick steps and summary.

    ``sessions`` are sessionized readings (``sessionize`` or
    ``sessionize_bucketed``).  Columns: ``first_seq, station_id, day,
    last_seq, first_ts, last_ts, readings, first_tick, last_tick,
    internal_glitch`` (the burst edges), ``pos_ticks`` (sum of positive
    steps), ``min_step`` (most negative step), ``held_readings`` /
    ``new_readings`` (by origin) and the summary ``datetime, temp_c,
    press_pa, humidity_perc, humidity_soil_raw, humidity_soil`` plus
    ``temp_gap`` (mean difference of the two temperature sensors).
    """
    has_src = "src" in sessions.columns
    aggs = [
        F.min_by("seq", "_ord").alias("first_seq"),
        F.max_by("seq", "_ord").alias("last_seq"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("ticks", "_ord").alias("first_tick"),
        F.max_by("ticks", "_ord").alias("last_tick"),
        F.coalesce(F.max(F.abs("step") > F.lit(cfg.max_jump)), F.lit(False)).alias("internal_glitch"),
        F.coalesce(F.sum(F.greatest(F.col("step"), F.lit(0))), F.lit(0)).cast("bigint").alias("pos_ticks"),
        F.min("step").alias("min_step"),
        F.max(F.when(F.col("is_middle"), F.col("ts"))).alias("datetime"),
        *_exact_sums(_SUMS),
        F.avg(F.col("temp1") - F.col("temp2")).alias("temp_gap"),
    ]
    if has_src:
        aggs += [
            F.count(F.when(F.col("src") == "held", 1)).alias("held_readings"),
            F.count(F.when(F.col("src") != "held", 1)).alias("new_readings"),
        ]
    return _summarized(sessions.groupBy(*_DAY_KEYS, "day", "burst_no").agg(*aggs), cfg)


def _summarized(agg: DataFrame, cfg: EtlConfig) -> DataFrame:
    """The burst table from each burst's edges, counts and exact sums."""
    n = F.col("readings")
    agg = agg.select(*[c for c in agg.columns if not c.startswith(("_w_", "_s_")) or c == "_s_gap"], *map(_add_up, _SUMS))
    return agg.select(
        "first_seq", "station_id", "day", "last_seq", "first_ts", "last_ts", "readings",
        "first_tick", "last_tick", "internal_glitch", "pos_ticks", "min_step",
        *[c for c in ("held_readings", "new_readings") if c in agg.columns],
        "datetime",
        _mean2(F.col("_s_temp"), n * 2).alias("temp_c"),
        _mean2(F.col("_s_press"), n).alias("press_pa"),
        _mean2(F.col("_s_hum"), n).alias("humidity_perc"),
        _mean2(F.col("_s_soil"), n).alias("humidity_soil_raw"),
        soil_class(F.col("_s_soil"), n, cfg).alias("humidity_soil"),
        "temp_gap",
    )


def sessions_for(readings: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Sessionized readings: hour-bucketed by default, whole day files in the legacy-compatible mode."""
    if cfg.drop_burst_head:
        return sessionize(cluster_by_day(readings), cfg)
    return sessionize_bucketed(readings, cfg)


EDGE_COLUMNS = [
    "first_seq", "station_id", "day", "last_seq", "first_ts", "last_ts",
    "readings", "first_tick", "last_tick", "internal_glitch",
]

SUMMARY_COLUMNS = [
    "first_seq", "station_id", "day", "readings", "datetime", "temp_c", "press_pa",
    "humidity_perc", "humidity_soil_raw", "humidity_soil",
]


def burst_size_histogram(bursts: DataFrame) -> DataFrame:
    return bursts.groupBy("station_id", "readings").agg(F.count(F.lit(1)).alias("bursts"))


def soil_class_counts(bursts: DataFrame) -> DataFrame:
    return bursts.groupBy("station_id", "day", "humidity_soil").agg(F.count(F.lit(1)).alias("bursts"))


def carry_over_bursts(bursts: DataFrame) -> DataFrame:
    """Bursts that join readings held by an earlier cycle with new ones."""
    return bursts.filter(F.col("held_readings") > 0).select(
        "first_seq", "station_id", "day", "held_readings", "new_readings"
    )


# ---------------------------------------------------------------- bursts without tagged readings

def bursts_of(readings: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """The burst table of ``readings``, the same as ``burst_table(sessions_for(readings))``.

    Readings are shuffled and sorted once, by station, day file and hour.  A burst
    too far from both ends of its hour to go on in another is summed up there.
    Readings of the others stay single; with the finished bursts, a few rows a
    station-day, they are joined to bursts along the day file in the same way.
    """
    if cfg.drop_burst_head:
        return burst_table(sessions_for(readings, cfg), cfg)
    gap = cfg.gap_seconds * 1_000_000
    keys = [*_DAY_KEYS, "_bucket"]
    r = readings.withColumn("_bucket", F.floor(F.unix_micros("ts") / F.lit(_BUCKET_MICROS)))
    whole = _whole(Window.partitionBy(*keys).orderBy("ts", "seq"))
    r = r.repartition(*keys).withColumns({"_from": F.min("ts").over(whole), "_to": F.max("ts").over(whole)})
    r = _numbered(_without_copies(r, keys), keys, ("ts", "seq"), ("ts", "ticks"), gap)
    begin = F.col("_bucket") * _BUCKET_MICROS
    single = ((F.col("_start") == 1) & (F.unix_micros("_from") - begin < gap)) | (
        F.col("_last") & (begin + _BUCKET_MICROS - F.unix_micros("_to") < gap)
    )
    r = r.withColumn("_single", single)
    step = F.when(~F.col("_single") & (F.col("_rn") > F.col("_start")), F.col("ticks") - F.col("_prev_tick"))
    origin = [F.count(F.when(c, 1)).alias(name) for name, c in (
        ("held_readings", F.col("src") == "held"), ("new_readings", F.col("src") != "held")
    )] if "src" in readings.columns else []
    parts = r.withColumn("step", step).groupBy(
        *keys, "day", F.when(F.col("_single"), F.col("_rn")).otherwise(F.col("_start")).alias("_part")
    ).agg(
        *_edges("seq", "seq", "ts", "ts", "ticks", "ticks"),
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.max(F.abs("step") > cfg.max_jump), F.lit(False)).alias("internal_glitch"),
        F.sum(F.greatest("step", F.lit(0))).alias("pos_ticks"),
        F.min("step").alias("min_step"),
        F.max(F.when(F.col("_single") | _is_middle(), F.col("ts"))).alias("datetime"),
        *_exact_sums(_SUMS),
        F.sum(F.col("temp1") - F.col("temp2")).alias("_s_gap"),
        *origin,
    )

    p = _numbered(parts, _DAY_KEYS, ("first_ts", "first_seq"), ("last_ts", "last_tick"), gap)
    step = F.when(F.col("_rn") > F.col("_start"), F.col("first_tick") - F.col("_prev_tick"))
    bursts = p.withColumn("step", step).groupBy(*_DAY_KEYS, "day", "_start").agg(
        *_edges("first_seq", "last_seq", "first_ts", "last_ts", "first_tick", "last_tick"),
        F.sum("readings").alias("readings"),
        F.max(F.col("internal_glitch") | F.coalesce(F.abs("step") > cfg.max_jump, F.lit(False))).alias("internal_glitch"),
        F.sum(F.col("pos_ticks") + F.greatest("step", F.lit(0))).alias("pos_ticks"),
        F.min(F.least("min_step", "step")).alias("min_step"),
        F.max(F.when(_is_middle(), F.col("datetime"))).alias("datetime"),
        *[F.sum(part + name).alias(part + name) for name in _SUMS for part in ("_w_", "_s_")],
        (F.sum("_s_gap") / F.sum("readings")).alias("temp_gap"),
        *[F.sum(c).alias(c) for c in ("held_readings", "new_readings") if origin],
    )
    return _summarized(bursts, cfg)


def _numbered(rows: DataFrame, keys: list[str], first: tuple[str, str], last: tuple[str, str], gap: int) -> DataFrame:
    """Numbers the rows of each key in order, with the number that opens their burst.

    ``first`` names the columns that order the rows, ``last`` a row's last time and
    tick.  Adds ``_rn``, ``_prev_tick``, ``_start``, the burst's ``_size`` in rows and
    whether it is the key's ``_last``.  All windows share one sort.
    """
    order = Window.partitionBy(*keys).orderBy(*first)
    r = rows.select(
        "*", F.row_number().over(order).alias("_rn"), F.lag(last[0]).over(order).alias("_prev_ts"),
        F.lag(last[1]).over(order).alias("_prev_tick"),
    )
    opens = F.col("_prev_ts").isNull() | (F.unix_micros(first[0]) - F.unix_micros("_prev_ts") >= gap)
    following = f"lead(_open) ignore nulls over (partition by {', '.join(keys)} order by {', '.join(first)})"
    r = r.withColumn("_open", F.when(opens, F.col("_rn"))).select(
        "*", F.max("_open").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_start"),
        F.expr(following).alias("_next"), F.count(F.lit(1)).over(_whole(order)).alias("_count"),
    )
    size = F.coalesce("_next", F.col("_count") + 1) - F.col("_start")
    return r.withColumns({"_size": size, "_last": F.col("_next").isNull()}).drop("_prev_ts", "_open", "_next", "_count")


def _whole(order: WindowSpec) -> WindowSpec:
    """All rows of a key.  Spark computes windows of the same order in one pass."""
    return order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _is_middle() -> Column:
    return F.col("_rn") == F.col("_start") + F.floor(F.col("_size") / 2)


def _edges(first_seq: str, last_seq: str, first_ts: str, last_ts: str, first_tick: str, last_tick: str) -> list[Column]:
    return [
        F.min_by(first_seq, "_rn").alias("first_seq"), F.max_by(last_seq, "_rn").alias("last_seq"),
        F.min(first_ts).alias("first_ts"), F.max(last_ts).alias("last_ts"),
        F.min_by(first_tick, "_rn").alias("first_tick"), F.max_by(last_tick, "_rn").alias("last_tick"),
    ]


# ---------------------------------------------------------------- hot-day sessionization

_BUCKET_MICROS = 3600 * 1_000_000


def sessionize_bucketed(readings: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Sessionized readings with each station's day file split into hour buckets.

    Gives the same bursts as ``sessionize(cluster_by_day(readings))`` in
    the default mode, but no window partition holds more than one hour of
    one station's readings, so a station that sends a large share of all
    data is spread over many tasks:

    * inside a bucket, windows give each reading its predecessor and rank;
    * per bucket, the last reading and the row count are kept (one row per
      station-hour); a window over those small rows gives each bucket the
      last reading before it and the number of readings before it;
    * a reading opens a burst after a gap of ``gap_seconds`` or more; the
      burst id is the day-wide index of its opening reading, carried into
      later buckets the same way, and the next opening index (carried
      backwards) gives each reading its burst's size, hence the middle one;
    * ``burst_table`` then aggregates partially per bucket before its exchange.
    """
    if cfg.drop_burst_head:
        raise ValueError("sessionize_bucketed builds the default bursts; use sessionize for the legacy-compatible mode")
    keys = [*_DAY_KEYS, "_bucket"]
    gap = F.lit(cfg.gap_seconds * 1_000_000)
    r = readings.withColumn("_bucket", F.floor(F.unix_micros("ts") / F.lit(_BUCKET_MICROS)))
    r = _without_copies(r.repartition(*keys), keys)

    # inside a bucket: predecessor, rank, and the local openers (the bucket's
    # first reading is decided later, against the previous bucket)
    inside = Window.partitionBy(*keys).orderBy("ts", "seq")
    backwards = Window.partitionBy(*keys).orderBy(F.desc("ts"), F.desc("seq"))
    lag_ts = F.lag("ts").over(inside)
    r = r.select("*", lag_ts.alias("_lag_ts"), F.lag("ticks").over(inside).alias("_lag_tick"),
                 F.row_number().over(inside).alias("_rn"))
    local_open = F.col("_lag_ts").isNotNull() & (F.unix_micros("ts") - F.unix_micros("_lag_ts") >= gap)
    open_rn = F.when(local_open, F.col("_rn"))
    r = r.withColumn("_local_open", local_open).select(
        "*",
        F.max(open_rn).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_start_rn"),
        # read backwards, the frame only grows; a frame up to the end would be scanned anew for each row
        F.min(open_rn).over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("_next_rn"),
    )

    # one summary row per bucket, stitched along the day file
    per_bucket = r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.min("ts").alias("_first_ts"),
        F.max(F.struct("ts", "seq", "ticks")).alias("_last"),
        F.max(open_rn).alias("_max_open_rn"),
        F.min(open_rn).alias("_min_open_rn"),
    )
    day_buckets = Window.partitionBy(*_DAY_KEYS).orderBy("_bucket")
    b = per_bucket.select(
        "*",
        F.lag("_last").over(day_buckets).alias("_prev_last"),
        F.coalesce(F.sum("_cnt").over(day_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(day_buckets.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    first_opens = F.col("_prev_last").isNull() | (
        F.unix_micros("_first_ts") - F.unix_micros("_prev_last.ts") >= gap
    )
    b = b.withColumn("_first_opens", first_opens).withColumn(
        # day-wide index of the last and of the first opening reading in the bucket
        "_last_open_g",
        F.coalesce(F.col("_offset") + F.col("_max_open_rn") - 1, F.when(F.col("_first_opens"), F.col("_offset"))),
    ).withColumn(
        "_first_open_g",
        F.when(F.col("_first_opens"), F.col("_offset")).otherwise(F.col("_offset") + F.col("_min_open_rn") - 1),
    )
    b = b.select(
        *keys, "_prev_last", "_offset", "_total", "_first_opens",
        F.max("_last_open_g").over(day_buckets.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
        F.min("_first_open_g").over(day_buckets.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_next"),
    )
    r = r.join(b, keys, "left")

    first = F.col("_rn") == 1
    opens = F.when(first, F.col("_first_opens")).otherwise(F.col("_local_open"))
    prev_tick = F.when(first, F.col("_prev_last.ticks")).otherwise(F.col("_lag_tick"))
    r = r.withColumn("_opens", opens).withColumn("_g", F.col("_offset") + F.col("_rn") - 1).withColumn(
        "step", F.when(~F.col("_opens"), F.col("ticks") - prev_tick)
    )
    # the burst is identified by the day-wide index of its opening reading; its
    # size follows from the index of the next opening reading (or the day's end)
    start = F.coalesce(
        F.col("_offset") + F.col("_start_rn") - 1,
        F.when(F.col("_first_opens"), F.col("_offset")),
        F.col("_carry"),
    )
    nxt = F.coalesce(F.col("_offset") + F.col("_next_rn") - 1, F.col("_carry_next"), F.col("_total"))
    r = r.withColumn("burst_no", start).withColumn("_size", nxt - F.col("burst_no"))
    r = r.withColumn("_mid", F.col("_g") == F.col("burst_no") + F.floor(F.col("_size") / 2))

    return r.withColumn("_ord", F.col("_g")).withColumn("is_first", F.col("_opens")).withColumn(
        "is_middle", F.col("_mid")
    )
