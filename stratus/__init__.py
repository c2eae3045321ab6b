"""stratus: a Spark-native ETL and analytics engine for weather-station telemetry.

Stations send sensor readings by radio; a receiver stamps them and lands one
CSV line per reading in per-day files.  This package validates those lines,
groups them into transmission bursts, derives rain from the cumulative gauge
counter, and maintains per-burst (``live``) and hourly fact tables beside an
English/Spanish calendar dimension -- in batch or as Structured Streaming jobs.

Layout
------
``sources``    fixed-schema readers and landing sinks
``functions``  column expressions (line parsing, keys, soil classes, calendar)
``operators``  pure ``DataFrame -> DataFrame`` building blocks
``plans``      jobs that read tables, compose operators and write results
``streaming``  Structured Streaming versions of the jobs
"""

from stratus.config import EtlConfig

__all__ = ["EtlConfig"]
