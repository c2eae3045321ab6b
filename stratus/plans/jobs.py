"""Batch jobs over a data folder, each returning its result as a DataFrame.

Every job takes ``(spark, base)``, where ``base`` is the folder holding the
input tables (``raw_lines.parquet``, ``held_lines.parquet``, ...).  Jobs
that own a table write it to a fresh folder and return it as read back; the
others are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from stratus.config import DEFAULT
from stratus.operators import approx, audits, clocks, cycle, facts, frames, health, lineage, quality, rain, reports, series
from stratus.operators import bursts as B
from stratus.operators.soil_breaks import soil_breaks
from stratus.plans.pipeline import Pipeline
from stratus.session import new_run_dir
from stratus.sources.partitions import write_table

# default "current day" of a cycle and default cutoff of late landing
AS_OF = dt.date(2024, 3, 31)
LATE_CUTOFF = dt.datetime(2024, 3, 1)
RESUME_CUTOFF = dt.datetime(2024, 2, 15)
# default start of the hours that a forecast covers; it learns from those before
FORECAST_FROM = dt.datetime(2024, 3, 1)


def _written(spark: SparkSession, rows: DataFrame, name: str, *partition_cols: str) -> DataFrame:
    """``rows`` written as a table of a fresh folder under the shared folder, and read back."""
    return write_table(rows, f"{new_run_dir(spark, name)}/{name}", *partition_cols)


def valid_readings(spark: SparkSession, base: str) -> DataFrame:
    """Writes the typed, validated readings of the landed and held lines, by day."""
    return _written(spark, Pipeline(spark, base).valid, "valid_readings", "day")


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """Writes every line failing validation, as stored, with the first failing reason."""
    return _written(spark, Pipeline(spark, base).rejects, "quarantine")


def burst_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Writes one row per transmission burst with its edges and glitch flag, by day."""
    bursts = Pipeline(spark, base, with_state=False).bursts.select(*B.EDGE_COLUMNS)
    return _written(spark, bursts, "bursts", "day")


def burst_summaries(spark: SparkSession, base: str) -> DataFrame:
    """One row per burst: middle time, exact 2-decimal means and soil class."""
    return Pipeline(spark, base, with_state=False).bursts.select(*B.SUMMARY_COLUMNS)


def burst_size_histogram(spark: SparkSession, base: str) -> DataFrame:
    return B.burst_size_histogram(Pipeline(spark, base, with_state=False).bursts)


def soil_class_counts(spark: SparkSession, base: str) -> DataFrame:
    return B.soil_class_counts(Pipeline(spark, base, with_state=False).bursts)


def carry_over_bursts(spark: SparkSession, base: str) -> DataFrame:
    return B.carry_over_bursts(Pipeline(spark, base, with_state=False).bursts)


def burst_rain(spark: SparkSession, base: str) -> DataFrame:
    """Rain per burst with the baseline it was measured from."""
    return Pipeline(spark, base).rained.select(
        "first_seq", "station_id", "day", "baseline_tick", "baseline_from", "rain_mm"
    )


def counter_glitches(spark: SparkSession, base: str) -> DataFrame:
    return rain.counter_glitches(Pipeline(spark, base).rained)


def counter_resets(spark: SparkSession, base: str) -> DataFrame:
    return rain.counter_resets(Pipeline(spark, base).rained)


def next_tick_state(spark: SparkSession, base: str) -> DataFrame:
    """Writes the counter state that the next load starts from."""
    p = Pipeline(spark, base)
    return _written(spark, rain.next_tick_state(p.bursts, p.tick_state), "tick_state")


def rebuild_live(spark: SparkSession, base: str) -> DataFrame:
    """The per-burst live fact table rebuilt from every line and the saved state (lazy, no writes)."""
    return Pipeline(spark, base).live.select(*facts.LIVE_COLUMNS)


def rebuild_from_archive(spark: SparkSession, base: str) -> DataFrame:
    """Full rebuild job: writes valid readings, quarantine, burst edges with rain,
    the live table by day, the hourly table and the counter state under a fresh
    folder of the shared folder; returns the live table read back."""
    from stratus.plans.rebuild import rebuild

    p = Pipeline(spark, base)
    paths = rebuild(spark, p.lines, p.tick_state, new_run_dir(spark, "rebuild"))
    return spark.read.parquet(paths["live"]).select(*facts.LIVE_COLUMNS)


def hourly_facts(spark: SparkSession, base: str) -> DataFrame:
    """Writes each station's hourly means, soil class and rain, from the live rows, by day."""
    return _written(spark, Pipeline(spark, base).hourly.select(*facts.HOUR_COLUMNS), "hourly", "time_key_id")


def hourly_soil_mode(spark: SparkSession, base: str) -> DataFrame:
    return facts.hourly_soil_mode(Pipeline(spark, base).live)


def as_written_live_facts(spark: SparkSession, base: str) -> DataFrame:
    """Per-burst rows in the legacy-compatible mode (lost burst heads,
    3-second counter freshness, rain truncated to whole millimetres)."""
    live = Pipeline(spark, base, cfg=DEFAULT.as_written()).live
    return live.select(
        "station_id", "datetime", "hour_key_id", "hour", "time_key_id",
        *facts.MEASURE_COLUMNS, "humidity_soil", facts.RAIN,
    )


# ---------------------------------------------------------------- health and calibration

def station_health_daily(spark: SparkSession, base: str) -> DataFrame:
    """Shares of valid lines, rain glitches and wrong clocks, and the landing delay, by station and day."""
    p = Pipeline(spark, base)
    return health.station_health_daily(p.lines, p.rained)


def radio_link_daily(spark: SparkSession, base: str) -> DataFrame:
    """Signal strength, noise and lost bytes of each station's frames, by day."""
    return health.radio_link_daily(Pipeline(spark, base).table("radio_frames"))


def burst_day_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean size and length of bursts and the gaps between them, by station and hour of day."""
    return health.burst_day_profile(_in_calendar(spark, Pipeline(spark, base, with_state=False).bursts, "first_ts"))


def soil_break_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Breaks between the soil classes that fit each station's own bursts best."""
    return soil_breaks(Pipeline(spark, base, with_state=False).bursts)


def _in_calendar(spark: SparkSession, rows: DataFrame, time: str) -> DataFrame:
    from stratus.functions.calendar import calendar_days
    return rows.withColumn("time_key_id", facts.day_key(F.col(time))).join(calendar_days(spark), "time_key_id", "left_semi")


# ---------------------------------------------------------------- stored tables

def store_bootstrap(spark: SparkSession, base: str) -> DataFrame:
    """Creates a store, loads the facts of earlier loads and starts again; counts the fact rows of each calendar day."""
    from stratus.plans.etl import EtlStore, init_store, load_history

    store = init_store(EtlStore(spark, new_run_dir(spark, "bootstrap")))
    load_history(store, *_stores(spark, base))
    init_store(store)  # a later start finds the store and leaves it alone
    days = store.calendar()
    for name, table in (("live_rows", store.live()), ("hour_rows", store.hourly())):
        days = days.join(table.groupBy("time_key_id").agg(F.count("*").alias(name)), "time_key_id", "left")
    return days.fillna(0, ["live_rows", "hour_rows"])


def store_repair(spark: SparkSession, base: str) -> DataFrame:
    """Repairs copies of the stored fact tables and returns the live one."""
    from stratus.plans.store_repair import repair_store
    from stratus.plans.upserts import create_fact_table, read_live

    run = new_run_dir(spark, "repair")
    for table, name in zip(_stores(spark, base), ("live", "hourly")):
        create_fact_table(table, f"{run}/{name}")
    repair_store(spark, f"{run}/live", f"{run}/hourly", f"{run}/quarantine")
    return read_live(spark, f"{run}/live")


# ---------------------------------------------------------------- reports

def _calendar(spark: SparkSession) -> DataFrame:
    from stratus.functions.calendar import date_dimension
    return date_dimension(spark)


def daily_station_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_station_summary(Pipeline(spark, base).live)


def monthly_rain_bilingual(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_rain_bilingual(Pipeline(spark, base).live, _calendar(spark))


def weekend_weekday_rain(spark: SparkSession, base: str) -> DataFrame:
    return reports.weekend_weekday_rain(Pipeline(spark, base).live, _calendar(spark))


def hourly_facts_labeled(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_facts_labeled(Pipeline(spark, base).hourly, _calendar(spark))


def network_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.network_daily_summary(Pipeline(spark, base).live)


def top_rain_stations_monthly(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_rain_stations_monthly(Pipeline(spark, base).live)


def station_latest_state(spark: SparkSession, base: str) -> DataFrame:
    return reports.station_latest_state(Pipeline(spark, base).live)


def soil_class_transitions(spark: SparkSession, base: str) -> DataFrame:
    return reports.soil_class_transitions(Pipeline(spark, base).live)


def sensor_disagreement(spark: SparkSession, base: str) -> DataFrame:
    valid = Pipeline(spark, base).valid
    diff = F.abs(B.as_written("temp1") - B.as_written("temp2"))
    return valid.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        facts.exact_mean(F.sum(diff), F.count(diff)).alias("mean_abs_diff"),
        F.max(diff).cast("double").alias("max_abs_diff"),
        F.count(F.when(diff > 2, 1)).alias("over_2c"),
    )


# ---------------------------------------------------------------- time series

def _hourly_in_calendar(spark: SparkSession, base: str) -> DataFrame:
    from stratus.functions.calendar import calendar_days
    return Pipeline(spark, base).hourly.join(calendar_days(spark), "time_key_id", "left_semi")


def missing_hours(spark: SparkSession, base: str) -> DataFrame:
    return series.missing_hours(_hourly_in_calendar(spark, base))


def station_outages(spark: SparkSession, base: str) -> DataFrame:
    from stratus.functions.calendar import calendar_days
    valid = Pipeline(spark, base).valid.withColumn("time_key_id", facts.day_key(F.col("ts")))
    return series.station_outages(valid.join(calendar_days(spark), "time_key_id", "left_semi"))


def rain_events(spark: SparkSession, base: str) -> DataFrame:
    return series.rain_events(Pipeline(spark, base).hourly)


def dry_spells(spark: SparkSession, base: str) -> DataFrame:
    return series.dry_spells(Pipeline(spark, base).live)


def rolling_24h_rain(spark: SparkSession, base: str) -> DataFrame:
    return series.rolling_24h_rain(Pipeline(spark, base).hourly)


def pressure_tendency(spark: SparkSession, base: str) -> DataFrame:
    return series.pressure_tendency(Pipeline(spark, base).hourly)


def hourly_temperature_interpolated(spark: SparkSession, base: str) -> DataFrame:
    return series.hourly_temperature_interpolated(Pipeline(spark, base).hourly)


# ---------------------------------------------------------------- data quality

def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return quality.reject_reason_counts(Pipeline(spark, base).rejects)


def station_quality_daily(spark: SparkSession, base: str) -> DataFrame:
    return quality.station_quality_daily(Pipeline(spark, base).raw_lines)


def replayed_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.replayed_lines(Pipeline(spark, base).raw_lines)


def duplicate_readings(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_readings(Pipeline(spark, base).valid)


def clock_skew_readings(spark: SparkSession, base: str) -> DataFrame:
    return quality.clock_skew_readings(Pipeline(spark, base).valid)


def landing_delay_daily(spark: SparkSession, base: str) -> DataFrame:
    p = Pipeline(spark, base, with_held=False)
    valid = p.readings.dropDuplicates(["seq"]).withColumnRenamed("arrived_at", "landed_at")
    return quality.landing_delay_daily(valid)


def line_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """What became of every landed or held line: rejected, loaded or displaced, and the burst it went into."""
    return lineage.line_outcomes(Pipeline(spark, base).lines)


def clock_reset_repair(spark: SparkSession, base: str) -> DataFrame:
    """Writes the valid readings, by day, with likely times where the receiver's clock had been reset.

    The written table has what a rebuild needs.  Returns its repaired readings.
    """
    p = Pipeline(spark, base, with_held=False)
    readings = p.readings.withColumnRenamed("arrived_at", "landed_at").dropDuplicates(["seq"])
    table = _written(spark, clocks.repair_reset_clocks(readings), "repaired_readings", "day")
    return table.filter(F.col("stamped_ts").isNotNull()).select(
        "seq", "station_id", "day", F.col("stamped_ts").alias("ts"), "not_before", "not_after", F.col("ts").alias("repaired_ts")
    )


# ---------------------------------------------------------------- audits of stored facts

def _stores(spark: SparkSession, base: str):
    p = Pipeline(spark, base)
    return p.table("live_store"), p.table("hour_store")


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    from stratus.functions.calendar import calendar_days
    live, hour = _stores(spark, base)
    return audits.constraint_violations(live, hour, calendar_days(spark))


def orphan_fact_days(spark: SparkSession, base: str) -> DataFrame:
    from stratus.functions.calendar import calendar_days
    live, hour = _stores(spark, base)
    return audits.orphan_fact_days(live, hour, calendar_days(spark))


def duplicate_fact_keys(spark: SparkSession, base: str) -> DataFrame:
    live, hour = _stores(spark, base)
    return audits.duplicate_fact_keys(live, hour)


def hour_store_drift(spark: SparkSession, base: str) -> DataFrame:
    live, hour = _stores(spark, base)
    return audits.hour_store_drift(live, hour)


def store_archive_audit(spark: SparkSession, base: str) -> DataFrame:
    """Stored live rows against those rebuilt from the archived lines, by station and day."""
    p = Pipeline(spark, base)
    return lineage.archive_audit(p.live, p.table("live_store"))


def live_key_consistency(spark: SparkSession, base: str) -> DataFrame:
    live, _ = _stores(spark, base)
    return audits.live_key_consistency(live)


def changed_hours(spark: SparkSession, base: str) -> DataFrame:
    live, _ = _stores(spark, base)
    return audits.changed_hours(live)


# ---------------------------------------------------------------- radio frames

def frame_payloads(spark: SparkSession, base: str) -> DataFrame:
    return frames.frame_payloads(Pipeline(spark, base).table("radio_frames"))


def frame_quality_daily(spark: SparkSession, base: str) -> DataFrame:
    return frames.frame_quality_daily(frames.frame_payloads(Pipeline(spark, base).table("radio_frames")))


# ---------------------------------------------------------------- incremental loads

def oldest_pending_days(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    return cycle.oldest_pending_days(Pipeline(spark, base).raw_lines, k)


def open_burst_holdback(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Writes the readings of each station's last burst on day ``as_of``, which may still go on."""
    p = Pipeline(spark, base, with_state=False, keep_line=True)
    # bursts never span two day files
    sessions = B.sessions_for(p.readings.filter(F.col("day") == F.lit(as_of)), p.cfg)
    held = cycle.held_bursts(sessions, as_of).select("seq", "station_id", "file_name", "line")
    return _written(spark, held, "held_lines")


def live_upsert_plan(spark: SparkSession, base: str) -> DataFrame:
    """The live table after the upsert, as a single lazy plan (no writes)."""
    p = Pipeline(spark, base)
    return cycle.upsert_live(p.table("live_store"), p.live.select(*facts.LIVE_COLUMNS))


def hourly_refresh_plan(spark: SparkSession, base: str) -> DataFrame:
    """The hourly table after the refresh, as a single lazy plan (no writes)."""
    live, hour = _stores(spark, base)
    return cycle.refresh_hours(live, hour)


def live_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the rebuilt live rows into a copy of the stored live table.

    The copy is laid out by day under a fresh folder of the shared folder;
    only touched day partitions are rewritten.  Returns the table read back.
    """
    from stratus.plans import upserts

    p = Pipeline(spark, base)
    path = new_run_dir(spark, "live_upsert") + "/live"
    upserts.create_fact_table(p.table("live_store"), path)
    upserts.upsert_live_table(spark, path, p.live.select(*facts.LIVE_COLUMNS))
    return upserts.read_live(spark, path)


def hourly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the hours with changed live rows in copies of the stored tables.

    Rewrites the touched day partitions of the hourly table, then clears the
    dirty flags of the live table.  Returns the hourly table read back.
    """
    from stratus.plans import upserts

    live, hour = _stores(spark, base)
    run = new_run_dir(spark, "hourly_refresh")
    upserts.create_fact_table(live, run + "/live")
    upserts.create_fact_table(hour, run + "/hourly")
    upserts.refresh_hourly_table(spark, run + "/live", run + "/hourly")
    return upserts.read_hourly(spark, run + "/hourly")


def hourly_changed_scope(spark: SparkSession, base: str) -> DataFrame:
    live, _ = _stores(spark, base)
    return cycle.changed_scope_hours(live)


def _cycle_emitted(p: Pipeline, as_of) -> DataFrame:
    """Live rows a cycle emits: every burst except the ones held back for ``as_of``.

    Held bursts still offer their counter edge, so rain is computed over all
    bursts before the held ones are removed.
    """
    held = cycle.held_bursts(p.sessions, as_of).filter(F.col("is_first")).select(
        F.col("seq").alias("first_seq")
    )
    rained = p.rained.join(held, "first_seq", "left_anti")
    return facts.live_rows(rained).select(*facts.LIVE_COLUMNS)


def etl_cycle_live_plan(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """The live table one cycle leaves, as a single lazy plan (no writes)."""
    p = Pipeline(spark, base)
    return cycle.replace_station_days(p.table("live_store"), _cycle_emitted(p, as_of))


def etl_cycle_hourly_plan(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """The hourly table one cycle leaves, as a single lazy plan (no writes)."""
    p = Pipeline(spark, base)
    stored = p.table("live_store")
    emitted = _cycle_emitted(p, as_of)
    final = cycle.replace_station_days(stored, emitted)
    days = cycle.touched_days(final, emitted, stored)
    return cycle.rebuild_hours_of_days(final, p.table("hour_store"), days)


def late_data_repair(spark: SparkSession, base: str, cutoff=LATE_CUTOFF) -> DataFrame:
    """Repairs live and hourly tables, built without the lines landed from ``cutoff`` on, for those lines.

    Returns the live rows of the repaired station-days as the table holds them.
    """
    from stratus.plans import repair, upserts

    p = Pipeline(spark, base)
    in_time = p.raw_lines.filter(F.coalesce(F.col("landed_at") < F.lit(cutoff), F.lit(True)))
    run = new_run_dir(spark, "late_repair")
    upserts.create_fact_table(Pipeline(spark, base, raw=in_time).live, run + "/live")
    stored = spark.read.schema(p.live.schema).parquet(run + "/live")
    upserts.create_fact_table(facts.hourly_rollup(stored), run + "/hourly")

    late = p.readings.filter((F.col("src") == "raw") & (F.col("arrived_at") >= F.lit(cutoff)))
    days = cycle.late_touched_days(late, p.bursts)
    return repair.repair_days(run + "/live", run + "/hourly", p.live, days).select(
        "station_id", "day", "datetime", "hour_key_id", "hour", "time_key_id",
        *facts.MEASURE_COLUMNS, "humidity_soil", facts.RAIN,
    )


# ---------------------------------------------------------------- approximate estimates

def approx_daily_station_counts(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_daily_station_counts(Pipeline(spark, base).valid)


def approx_temp_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_temp_quantiles(Pipeline(spark, base).valid)


def sampled_reject_rate(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    p = Pipeline(spark, base, with_held=False)
    return approx.sampled_reject_rate(p.classified, fraction, seed)


def approx_top_reject_stations(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_reject_stations(Pipeline(spark, base).rejects)


# ---------------------------------------------------------------- ETL cycles over a store

def _fresh_store(spark: SparkSession, base: str, job: str):
    from stratus.plans.etl import store_from_tables

    p = Pipeline(spark, base)
    return store_from_tables(spark, new_run_dir(spark, job), p.table), p


def etl_cycle_live(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """One ETL cycle over all landed lines; returns the live table it leaves."""
    from stratus.plans.etl import run_cycle

    store, p = _fresh_store(spark, base, "etl_cycle")
    run_cycle(store, p.raw_lines, "cycle-1", as_of)
    return store.live()


def etl_cycle_hourly(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """One ETL cycle over all landed lines; returns the hourly table it leaves."""
    from stratus.plans.etl import run_cycle

    store, p = _fresh_store(spark, base, "etl_cycle")
    run_cycle(store, p.raw_lines, "cycle-1", as_of)
    return store.hourly()


def resume_after_stop(spark: SparkSession, base: str, cutoff=RESUME_CUTOFF) -> DataFrame:
    """Two cycles split at a landing time, the job stopped in between.

    Cycle 1 takes the lines landed before ``cutoff`` (holding back as of the
    cutoff's date); cycle 2 resumes from the saved store and closes every day.
    """
    from stratus.plans.etl import EtlStore, run_cycle

    store, p = _fresh_store(spark, base, "resume")
    first = p.raw_lines.filter(F.col("landed_at") < F.lit(cutoff))
    rest = p.raw_lines.filter(~(F.col("landed_at") < F.lit(cutoff)))
    run_cycle(store, first, "cycle-1", cutoff.date())
    resumed = EtlStore(spark, store.root)
    run_cycle(resumed, rest, "cycle-2", None)
    return resumed.live()


def land_radio_frames(spark: SparkSession, base: str) -> DataFrame:
    """The receiver's batch job: land captured frames as lines in per-day files.

    Writes to a fresh landing folder under the shared folder and returns the
    landed lines read back.
    """
    from stratus.streaming.jobs import land_frames, read_landed

    landing = new_run_dir(spark, "landing") + "/landed"
    land_frames(Pipeline(spark, base).table("radio_frames"), landing)
    return read_landed(spark, landing)


def as_written_rain_chain(spark: SparkSession, base: str, max_age_s: int = 10800) -> DataFrame:
    """Burst rain when only good, non-zero counts are saved as the next baseline."""
    from dataclasses import replace

    cfg = replace(DEFAULT, max_age_seconds=max_age_s)
    p = Pipeline(spark, base, cfg=cfg)
    return rain.as_written_rain_chain(p.bursts, p.tick_state, cfg)


# ---------------------------------------------------------------- learned checks

def sensor_fault_detection(spark: SparkSession, base: str) -> DataFrame:
    """Bursts whose readings look faulty against their station's learned norm."""
    from stratus.operators.models import sensor_faults

    return sensor_faults(Pipeline(spark, base, with_state=False).bursts)


def rain_nowcast(spark: SparkSession, base: str) -> DataFrame:
    """Next-hour rain probability per station-hour from a model fit on earlier hours."""
    from stratus.operators.models import rain_nowcast as nowcast

    return nowcast(Pipeline(spark, base).hourly)


def soil_moisture_forecast(spark: SparkSession, base: str, split=FORECAST_FROM) -> DataFrame:
    """Soil moisture a day after every station-hour from ``split`` on, learned from earlier hours."""
    from stratus.operators.models import soil_forecast

    return soil_forecast(_hourly_in_calendar(spark, base), split)
