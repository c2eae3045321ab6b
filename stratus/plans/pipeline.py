"""The batch pipeline from landed lines to fact rows, as lazily composed DataFrames.

``Pipeline`` reads the input tables of one data folder once and exposes each
stage (classified lines, readings, bursts, rain, live and hourly rows) as a
DataFrame.  Stages are plain lazy plans; jobs that write results persist the
stages they reuse.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import DEFAULT, EtlConfig
from stratus.operators import bursts as B
from stratus.operators import facts
from stratus.operators import rain
from stratus.operators import readings as R
from stratus.sources.tables import read_table


@dataclass
class Pipeline:
    """Stages of the batch pipeline over the tables in ``base``.

    ``lines`` may replace the landed lines (for example, a subset of a cycle),
    ``held`` the held-back readings and ``tick_state`` the saved counter
    state; by default they are read from ``base``.
    """

    spark: SparkSession
    base: str | None = None
    cfg: EtlConfig = DEFAULT
    with_held: bool = True
    with_state: bool = True
    raw: DataFrame | None = None
    held: DataFrame | None = None
    state: DataFrame | None = None
    keep_line: bool = False

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def raw_lines(self) -> DataFrame:
        return self.raw if self.raw is not None else self.table("raw_lines")

    @cached_property
    def held_lines(self) -> DataFrame | None:
        if not self.with_held:
            return None
        return self.held if self.held is not None else self.table("held_lines")

    @cached_property
    def tick_state(self) -> DataFrame | None:
        if not self.with_state:
            return None
        return self.state if self.state is not None else self.table("tick_state")

    @cached_property
    def lines(self) -> DataFrame:
        return R.pending_lines(self.raw_lines, self.held_lines)

    @cached_property
    def classified(self) -> DataFrame:
        return R.classify(self.lines, self.cfg)

    @cached_property
    def readings(self) -> DataFrame:
        """Valid readings with ``file_name`` and ``src`` (copies not yet removed)."""
        extra = ["line"] if self.keep_line else []
        return self.classified.filter(F.col("reason").isNull()).select(
            *R.READING_COLUMNS, "file_name", "src", "arrived_at", *extra
        )

    @cached_property
    def valid(self) -> DataFrame:
        """Valid readings, one row per seq."""
        return R.valid_readings(self.classified).dropDuplicates(["seq"])

    @cached_property
    def rejects(self) -> DataFrame:
        """Quarantined lines, one row per seq."""
        return R.quarantined_lines(self.classified).dropDuplicates(["seq"])

    @cached_property
    def sessions(self) -> DataFrame:
        return B.sessions_for(self.readings, self.cfg)

    @cached_property
    def bursts(self) -> DataFrame:
        return B.bursts_of(self.readings, self.cfg)

    @cached_property
    def rained(self) -> DataFrame:
        return rain.with_baseline(self.bursts, self.tick_state, self.cfg)

    @cached_property
    def live(self) -> DataFrame:
        """Live rows with an extra ``day`` column (the day file of the burst)."""
        return facts.live_rows(self.rained)

    @cached_property
    def hourly(self) -> DataFrame:
        return facts.hourly_rollup(self.live)
