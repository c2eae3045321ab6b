"""From landed lines to typed readings and a quarantine.

Every line ends up in exactly one of the two outputs.  Lines are identified by
``seq``; rows repeating a ``seq`` are copies of one landed line and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.config import DEFAULT, EtlConfig
from stratus.functions.lines import MEASURES, file_day, parse_checks, reason_of, trimmed, typed_fields

READING_COLUMNS = ["seq", "station_id", "day", "ts", *MEASURES, "ticks"]
CHECK_COLUMNS = ["_parse_ok", "_ts_text_ok"]


def pending_lines(raw: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Lines to process: landed lines plus readings held back by an earlier cycle.

    ``src`` tells where a line came from (``raw`` or ``held``); ``arrived_at``
    is when it reached the inbox or the hold-back table.
    """
    out = raw.select(
        "seq", "station_id", "file_name", "line",
        F.col("landed_at").alias("arrived_at"), F.lit("raw").alias("src"),
    )
    if held is not None:
        out = out.unionByName(
            held.select(
                "seq", "station_id", "file_name", "line",
                F.col("held_at").alias("arrived_at"), F.lit("held").alias("src"),
            )
        )
    return out


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each line with ``day`` (kept if it is there), its typed fields and the format checks that need its text.

    The line is trimmed and split once.  What comes out doesn't depend on any
    setting, so it can be stored and judged later by ``judge``.
    """
    split = lines.withColumn("_text", trimmed(F.col("line"))).withColumn("_parts", F.split("_text", ","))
    typed = typed_fields(F.col("_parts"))
    checks = parse_checks(F.col("_parts"), F.col("_text"))
    return split.select(
        *[c for c in lines.columns if c != "day"],
        F.col("day") if "day" in lines.columns else file_day(F.col("file_name")).alias("day"),
        *[typed[c].alias(c) for c in ("ts", *MEASURES, "ticks")],
        *[v.alias(k) for k, v in checks.items()],
    )


def judge(parsed: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Adds each parsed line's ``reason``, null if it is valid, in place of its format checks.

    The reason is derived inside a one-row generator.  The generator keeps the
    optimizer from copying the parse into later filters on ``reason`` (a filter
    cannot move below the generator that produces its column).
    """
    return parsed.select(
        *[c for c in parsed.columns if c not in CHECK_COLUMNS],
        F.inline(F.array(F.struct(reason_of(cfg).alias("reason")))),
    )


def classify(lines: DataFrame, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Parse and validate each line; adds ``day``, typed fields and ``reason``."""
    return judge(parse_lines(lines), cfg)


def valid_readings(classified: DataFrame) -> DataFrame:
    """Typed rows of the lines that pass every check."""
    return classified.filter(F.col("reason").isNull()).select(*READING_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rows of the lines that fail a check, with the first failing reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "seq", "station_id", "file_name", "line", "reason"
    )
