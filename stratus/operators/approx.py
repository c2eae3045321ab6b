"""Approximate and sampled data-quality estimates.

Sketch aggregates (HyperLogLog++, Greenwald-Khanna quantiles) merge partial
states map-side, so their memory per group is fixed whatever the data size.
Sampling is decided per line by a seeded hash of its ``seq``: every copy of a
line gets the same decision, and a rerun with the same seed draws the same
sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.reports import top_k_per_group

_HASH_SPACE = 1 << 30


def approx_daily_station_counts(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    return valid.groupBy("day").agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("stations_est")
    )


def approx_temp_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    temp = (F.col("temp1") + F.col("temp2")) / 2
    q = F.percentile_approx(temp, [0.5, 0.9], accuracy)
    return valid.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select("station_id", "day", "readings", F.col("_q")[0].alias("temp_p50"), F.col("_q")[1].alias("temp_p90"))


def in_sample(seq: Column, fraction: float, seed: int) -> Column:
    """A per-line Bernoulli draw with probability ``fraction``, fixed by ``seed``."""
    bucket = F.pmod(F.xxhash64(seq, F.lit(seed)), F.lit(_HASH_SPACE))
    return bucket < F.lit(int(round(fraction * _HASH_SPACE)))


def sampled_reject_rate(classified: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Share of rejected lines per day, estimated from a hash sample of the lines."""
    sample = classified.filter(in_sample(F.col("seq"), fraction, seed)).dropDuplicates(["seq"])
    return sample.groupBy("day").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.avg(F.col("reason").isNotNull().cast("double")).alias("reject_share_est"),
    )


def approx_top_reject_stations(rejects: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stations with most rejected lines (counts are exact here)."""
    counts = rejects.groupBy("station_id").agg(F.count(F.lit(1)).alias("rejects_est")).withColumn("_all", F.lit(0))
    top = top_k_per_group(counts, ["_all"], [F.desc("rejects_est"), F.asc("station_id")], k, "station_id")
    return top.select("station_id", "rejects_est")
