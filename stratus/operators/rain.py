"""Rain of each burst from the cumulative rain-gauge counter.

The gauge reports a running tick count (``mm_per_tick`` each).  A burst's rain
is the sum of the positive steps from a baseline to its first tick and then
between its consecutive ticks; a step larger than ``max_jump`` either way
means the counter glitched and the rain is unknown (null).

The baseline is an as-of lookup: the station's latest *edge* strictly before
the burst's last reading, if younger than ``max_age_seconds``, else the
burst's own first tick.  Edges are the last readings of bursts without an
internal glitch, plus the counter state saved by an earlier load (which
orders before a burst edge at the same time).

The lookup is one window over each station's bursts (not readings) with a
range frame ending just before the current time, so it stays a streaming
aggregate inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.config import DEFAULT, EtlConfig
from stratus.functions.shipping import ship_by_value

# state edges sort before burst edges that share their time
STATE_ORDER = -(2**63)


def _edge(t: Column, order: Column, tick: Column) -> Column:
    return F.struct(F.unix_micros(t).alias("t"), order.alias("o"), tick.alias("tick"))


def state_edges(tick_state: DataFrame) -> DataFrame:
    """Usable saved counter states: one edge per row with a readable tick."""
    return tick_state.filter(F.col("last_tick").isNotNull() & F.col("last_ts").isNotNull()).select(
        "station_id", F.col("last_ts").alias("edge_ts"), F.col("last_tick").alias("edge_tick")
    )


def with_baseline(bursts: DataFrame, tick_state: DataFrame | None, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Add ``baseline_tick``, ``baseline_from``, ``between_step``, ``rain_mm``.

    ``bursts`` needs ``station_id, last_ts, last_seq, first_tick, last_tick,
    internal_glitch, pos_ticks`` and ``min_step``.
    """
    cols = bursts.columns
    b = bursts.select(
        *cols,
        F.lit(False).alias("_state"),
        F.when(~F.col("internal_glitch"), _edge(F.col("last_ts"), F.col("last_seq"), F.col("last_tick"))).alias("_edge"),
        F.unix_micros("last_ts").alias("_t"),
    )
    if tick_state is not None:
        s = state_edges(tick_state).select(
            *[F.lit(None).cast(bursts.schema[c].dataType).alias(c) for c in cols if c != "station_id"],
            "station_id",
            F.lit(True).alias("_state"),
            _edge(F.col("edge_ts"), F.lit(STATE_ORDER).cast("bigint"), F.col("edge_tick")).alias("_edge"),
            F.unix_micros("edge_ts").alias("_t"),
        ).select(*b.columns)
        b = b.unionByName(s)
    looked = _previous_edge(b).filter(~F.col("_state"))

    fresh = F.col("_prev").isNotNull() & (
        F.col("_t") - F.col("_prev.t") < F.lit(cfg.max_age_seconds * 1_000_000)
    )
    baseline_tick = F.when(fresh, F.col("_prev.tick")).otherwise(F.col("first_tick"))
    baseline_from = F.when(fresh & (F.col("_prev.o") == F.lit(STATE_ORDER)), F.lit("state")).when(
        fresh, F.lit("burst")
    ).otherwise(F.lit("own"))
    out = looked.select(
        *cols,
        baseline_tick.alias("baseline_tick"),
        baseline_from.alias("baseline_from"),
    ).withColumn("between_step", F.col("first_tick") - F.col("baseline_tick"))
    glitched = F.col("internal_glitch") | (F.abs("between_step") > F.lit(cfg.max_jump))
    tick_sum = F.greatest(F.col("between_step"), F.lit(0)) + F.col("pos_ticks")
    return out.withColumn("glitched", glitched).withColumn(
        "rain_mm", F.when(~glitched, rain_of_ticks(tick_sum, cfg))
    )


_BUCKET_MICROS = 3600 * 1_000_000


def _previous_edge(b: DataFrame) -> DataFrame:
    """Add ``_prev``: the greatest ``_edge`` with a time strictly before ``_t``, per station.

    Rows are split into hour buckets of ``_t``.  Inside a bucket a range
    window finds the greatest earlier edge; across buckets the greatest edge
    of all earlier buckets comes from a prefix maximum over per-bucket
    maxima (one row per station-hour).  A busy station is thus spread over
    many tasks instead of one window partition.
    """
    b = b.withColumn("_bucket", F.floor(F.col("_t") / F.lit(_BUCKET_MICROS)))
    inside = Window.partitionBy("station_id", "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    with_inside = b.withColumn("_prev_in", F.max("_edge").over(inside))
    # derived from the windowed rows so both branches share one shuffle
    per_bucket = with_inside.groupBy("station_id", "_bucket").agg(F.max("_edge").alias("_bucket_max"))
    earlier = Window.partitionBy("station_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("station_id", "_bucket", F.max("_bucket_max").over(earlier).alias("_prev_out"))
    return (
        with_inside.join(carry, ["station_id", "_bucket"], "left")
        .withColumn("_prev", F.greatest("_prev_in", "_prev_out"))
        .drop("_prev_in", "_prev_out", "_bucket")
    )


def rain_of_ticks(ticks: Column, cfg: EtlConfig = DEFAULT) -> Column:
    """Millimetres for a tick count, computed in decimal so 3 ticks are 0.3 mm."""
    mm = ticks.cast("decimal(20,0)") * F.lit(str(cfg.mm_per_tick)).cast("decimal(12,6)")
    if cfg.truncate_rain:
        mm = F.floor(mm)
    return mm.cast("double")


def counter_glitches(rained: DataFrame) -> DataFrame:
    return rained.filter(F.col("rain_mm").isNull()).select(
        "first_seq", "station_id", "day",
        F.when(F.col("internal_glitch"), F.lit("internal")).otherwise(F.lit("between")).alias("kind"),
    )


def counter_resets(rained: DataFrame) -> DataFrame:
    """Bursts with known rain whose counter stepped down at least once."""
    min_step = F.least(F.col("between_step"), F.col("min_step"))
    return (
        rained.filter(F.col("rain_mm").isNotNull())
        .select("first_seq", "station_id", "day", min_step.alias("min_step"))
        .filter(F.col("min_step") < 0)
    )


def next_tick_state(bursts: DataFrame, tick_state: DataFrame | None) -> DataFrame:
    """The counter state to save: each station's greatest edge by (time, seq)."""
    edges = bursts.filter(~F.col("internal_glitch")).select(
        "station_id", _edge(F.col("last_ts"), F.col("last_seq"), F.col("last_tick")).alias("e"),
        F.col("last_ts").alias("ts"),
    )
    if tick_state is not None:
        edges = edges.unionByName(
            state_edges(tick_state).select(
                "station_id",
                _edge(F.col("edge_ts"), F.lit(STATE_ORDER).cast("bigint"), F.col("edge_tick")).alias("e"),
                F.col("edge_ts").alias("ts"),
            )
        )
    return edges.groupBy("station_id").agg(F.max_by("ts", "e").alias("last_ts"), F.max("e").alias("e")).select(
        "station_id", "last_ts", F.col("e.tick").alias("last_tick")
    )


ship_by_value(__name__)

CHAIN_SCHEMA = "first_seq bigint, station_id bigint, baseline_tick bigint, rain_mm double"


def _chain_segment(max_age: int, max_jump: int, mm_per_tick: float):
    """Sequential rain of one station's bursts under the save-only-good-counts rule.

    Takes plain numbers only, so the function ships to Python workers by value.
    """
    import numpy as np
    import pandas as pd

    scale = round(1 / mm_per_tick) if mm_per_tick < 1 else None

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["t", "last_seq"], kind="mergesort")
        has_init = bool(pdf["init_usable"].iloc[0]) and not pd.isna(pdf["init_t"].iloc[0])
        state_t = int(pdf["init_t"].iloc[0]) if has_init else None
        state_tick = int(pdf["init_tick"].iloc[0]) if has_init else None
        base_out, rain_out = [], []
        for t, ft, lt, glitch, pos in zip(pdf["t"].to_numpy(), pdf["first_tick"].to_numpy(),
                                         pdf["last_tick"].to_numpy(), pdf["internal_glitch"].to_numpy(),
                                         pdf["pos_ticks"].to_numpy()):
            fresh = state_t is not None and state_t < t and t - state_t < max_age
            base = state_tick if fresh else int(ft)
            between = int(ft) - base
            if glitch or abs(between) > max_jump:
                mm = None
            else:
                ticks = max(between, 0) + int(pos)
                mm = ticks / scale if scale else ticks * mm_per_tick
            base_out.append(base)
            rain_out.append(mm)
            if mm is not None and int(lt) != 0:
                state_t, state_tick = int(t), int(lt)
        return pd.DataFrame({
            "first_seq": pdf["first_seq"].to_numpy(),
            "station_id": pdf["station_id"].to_numpy(),
            "baseline_tick": np.array(base_out, dtype="int64"),
            "rain_mm": pd.array(rain_out, dtype="Float64"),
        })

    return run


def as_written_rain_chain(bursts: DataFrame, tick_state: DataFrame | None, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Rain when a zero or glitched counter is never saved as the next baseline.

    Each burst then depends on the outcome of the ones before it, so the scan
    is sequential -- but only within a *segment*: a run of a station's bursts
    (ordered by last reading) without a gap of ``max_age_seconds``.  Across
    such a gap every saved state is stale, so segments are independent and
    run in parallel (``applyInPandas`` per station and segment).  The saved
    state of an earlier load is only usable while no burst before it had a
    savable count; that flag comes from a window, not from the scan.
    """
    order = Window.partitionBy("station_id").orderBy("last_ts", "last_seq")
    b = bursts.select(
        "first_seq", "station_id", "last_ts", "last_seq", "first_tick", "last_tick", "internal_glitch", "pos_ticks",
        F.unix_micros("last_ts").alias("t"),
    )
    prev_t = F.lag("t").over(order)
    b = b.withColumn("_new", (prev_t.isNull() | (F.col("t") - prev_t >= F.lit(cfg.max_age_seconds * 1_000_000))).cast("int"))
    b = b.withColumn("seg", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    savable = (~F.col("internal_glitch") & (F.col("last_tick") != 0)).cast("int")
    b = b.withColumn("_ok_before", F.max(savable).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    seg_first = Window.partitionBy("station_id", "seg")
    b = b.withColumn(
        "init_usable", F.coalesce(F.min(F.when(F.col("_new") == 1, F.col("_ok_before"))).over(seg_first), F.lit(0)) == 0
    )
    if tick_state is not None:
        init = state_edges(tick_state).groupBy("station_id").agg(
            F.max_by(F.struct(F.unix_micros("edge_ts").alias("t"), F.col("edge_tick").alias("tick")), "edge_ts").alias("s")
        ).select("station_id", F.col("s.t").alias("init_t"), F.col("s.tick").alias("init_tick"))
        b = b.join(init, "station_id", "left")
    else:
        b = b.withColumn("init_t", F.lit(None).cast("bigint")).withColumn("init_tick", F.lit(None).cast("bigint"))
    cols = ["first_seq", "station_id", "t", "last_seq", "first_tick", "last_tick", "internal_glitch", "pos_ticks",
            "init_t", "init_tick", "init_usable", "seg"]
    fn = _chain_segment(cfg.max_age_seconds * 1_000_000, cfg.max_jump, cfg.mm_per_tick)
    return b.select(*cols).groupBy("station_id", "seg").applyInPandas(fn, CHAIN_SCHEMA)
