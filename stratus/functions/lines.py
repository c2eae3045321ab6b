"""Parsing and validation of landed reading lines, as JVM-side column expressions.

A line is ``ts,press,temp1,temp2,hum,soil,ticks``.  Validation gives the first
failing reason in the order ``parse``, ``range``, ``timestamp``:

* parse: fewer than seven fields, a measure that is not a decimal number
  (optional sign, digits, optional fraction and exponent, or nan/inf in any
  case, spaces around allowed), or a tick count that is not an integer;
* range: a value outside the inclusive bounds, NaN included;
* timestamp: the first field is not exactly ``yyyy-MM-ddTHH:mm:ss`` naming a
  real time.

Fields after the seventh are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.config import EtlConfig

# characters trimmed from both ends of a line before it is split
LINE_TRIM = " \t\r\n"

# the whole trimmed line: any first field, five decimal numbers, an integer, anything after
_NUM = r"\s*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf))\s*"
LINE_RE = r"(?s)^[^,]*" + ("," + _NUM) * 5 + r",\s*[+-]?[0-9]+\s*(?:,.*)?$"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
FILE_DAY_FORMAT = "yyyy_MM_dd'.csv'"

MEASURES = ("press", "temp1", "temp2", "hum", "soil")


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(LINE_TRIM))


def fields(line: Column) -> Column:
    """The comma-separated fields of a trimmed line."""
    return F.split(trimmed(line), ",")


def file_day(file_name: Column) -> Column:
    """The date named by a day file ``YYYY_MM_DD.csv``."""
    return F.try_to_date(file_name, FILE_DAY_FORMAT)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def _as_double(text: Column) -> Column:
    return F.btrim(text).try_cast("double")


def typed_fields(parts: Column) -> dict[str, Column]:
    """The typed fields of a split line (null where a field is missing or malformed)."""
    out = {name: _as_double(_field(parts, i + 1)) for i, name in enumerate(MEASURES)}
    out["ticks"] = F.btrim(_field(parts, 6)).try_cast("bigint")
    out["ts"] = F.try_to_timestamp(_field(parts, 0), F.lit(TIMESTAMP_FORMAT))
    return out


def parse_checks(parts: Column, line_text: Column) -> dict[str, Column]:
    """Format checks that need the text: the whole-line pattern and the timestamp pattern."""
    return {
        "_parse_ok": F.coalesce(line_text.rlike(LINE_RE), F.lit(False)),
        "_ts_text_ok": F.coalesce(_field(parts, 0).rlike(TIMESTAMP_RE), F.lit(False)),
    }


def reason_of(cfg: EtlConfig, c=F.col) -> Column:
    """First failing check of a line, from its typed fields and format checks (null if valid)."""

    def within(name: str, lo, hi) -> Column:
        v = c(name)
        return v.isNotNull() & ~F.isnan(v) & (v >= F.lit(lo)) & (v <= F.lit(hi))

    range_ok = (
        within("press", cfg.press_min, cfg.press_max)
        & within("temp1", cfg.temp_min, cfg.temp_max)
        & within("temp2", cfg.temp_min, cfg.temp_max)
        & within("hum", cfg.hum_min, cfg.hum_max)
        & within("soil", cfg.soil_min, cfg.soil_max)
        & c("ticks").isNotNull()
        & (c("ticks") >= F.lit(cfg.ticks_min))
    )
    ts_ok = c("_ts_text_ok") & c("ts").isNotNull()
    return (
        F.when(~c("_parse_ok"), F.lit("parse"))
        .when(~range_ok, F.lit("range"))
        .when(~ts_ok, F.lit("timestamp"))
    )
