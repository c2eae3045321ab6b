"""Settings of the telemetry pipeline, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Soil-moisture classes of the raw sensor mean, in ascending order of the upper
# break.  The last class has no upper break.  The labels are the stored values.
SOIL_BREAKS = (400.0, 800.0, 1200.0)
SOIL_LABELS = (
    "suelo seco",
    "suelo humedad baja",
    "suelo humedad media",
    "suelo humedad alta",
)


@dataclass(frozen=True)
class EtlConfig:
    """Bounds, thresholds and behaviour switches of the ETL.

    The defaults build the intended results.  ``as_written()`` returns the
    legacy-compatible settings, matching tables written by the legacy loader:
    it lost the first reading of every burst but the first of a day, treated
    a saved counter as fresh only for 3 seconds, and stored rain truncated to
    whole millimetres.
    """

    # inclusive validity bounds of the reading fields
    press_min: float = 500.0
    press_max: float = 2000.0
    temp_min: float = -30.0
    temp_max: float = 55.0
    hum_min: float = 0.0
    hum_max: float = 100.0
    soil_min: float = 0.0
    soil_max: float = 10000.0
    ticks_min: int = 0

    # a gap of this many seconds or more between readings starts a new burst
    gap_seconds: int = 100
    # rain-gauge resolution
    mm_per_tick: float = 0.1
    # a counter step larger than this (either way) makes a burst's rain unknown
    max_jump: int = 1000
    # a saved counter edge older than this is not used as the rain baseline
    max_age_seconds: int = 10800

    soil_breaks: tuple = SOIL_BREAKS
    soil_labels: tuple = SOIL_LABELS

    # legacy-compatible switches
    drop_burst_head: bool = False
    truncate_rain: bool = False

    def as_written(self) -> "EtlConfig":
        return replace(self, drop_burst_head=True, max_age_seconds=3, truncate_rain=True)


DEFAULT = EtlConfig()
