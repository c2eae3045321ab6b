"""Learned checks over the facts: sensor-fault flags, a next-hour rain model and a soil forecast.

All learn from the data with distributed Spark aggregates or Spark ML; the
learned state per station is a handful of numbers (robust location and
spread), so it is joined back without broadcasting anything that grows with
the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.config import DEFAULT, EtlConfig
from stratus.operators.bursts import soil_class
from stratus.operators.facts import RAIN

FAULT_MEASURES = ["temp_c", "press_pa", "humidity_perc", "humidity_soil_raw"]


def sensor_faults(bursts: DataFrame, z: float = 6.0, stuck_run: int = 6) -> DataFrame:
    """Flag bursts whose readings look faulty for their station.

    * ``outlier_<measure>``: the burst mean lies more than ``z`` robust
      deviations (1.4826 x MAD) from the station's median burst mean;
    * ``stuck_<measure>``: the value is identical over ``stuck_run``
      consecutive bursts of the station (a frozen sensor);
    * ``temp_drift``: the gap between the two temperature sensors in the
      burst (``temp_gap``) lies more than ``z`` robust deviations from the
      station's usual gap.

    Returns one row per (burst, fault) with a ``score`` (robust z or run length).
    """
    b = bursts
    measures = FAULT_MEASURES + ["temp_gap"]

    med = b.groupBy("station_id").agg(
        *[F.percentile_approx(m, 0.5, 10000).alias(f"{m}__med") for m in measures]
    )
    dev = b.join(med, "station_id").groupBy("station_id").agg(
        *[F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}__med")), 0.5, 10000).alias(f"{m}__mad") for m in measures]
    )
    stats = med.join(dev, "station_id")
    scored = b.join(stats, "station_id")

    order = Window.partitionBy("station_id").orderBy("datetime", "first_seq")
    run = order.rowsBetween(-(stuck_run - 1), 0)
    flags = []
    for m in measures:
        spread = F.col(f"{m}__mad") * F.lit(1.4826)
        rz = F.when(spread > 0, F.abs(F.col(m) - F.col(f"{m}__med")) / spread)
        name = "temp_drift" if m == "temp_gap" else f"outlier_{m}"
        flags.append(F.when(rz > z, F.struct(F.lit(name).alias("fault"), rz.alias("score"))))
        if m != "temp_gap":
            same = (F.min(m).over(run) == F.max(m).over(run)) & (F.count(m).over(run) == stuck_run)
            flags.append(F.when(same, F.struct(F.lit(f"stuck_{m}").alias("fault"), F.lit(float(stuck_run)).alias("score"))))
    out = scored.select("first_seq", "station_id", "datetime", F.array_compact(F.array(*flags)).alias("_f"))
    return out.select("first_seq", "station_id", "datetime", F.explode("_f").alias("f")).select(
        "first_seq", "station_id", "datetime", F.col("f.fault").alias("fault"), F.col("f.score").alias("score")
    )


def nowcast_features(hourly: DataFrame) -> DataFrame:
    """Per hourly row: recent tendency, humidity and rain, and next hour's rain."""
    t = F.unix_seconds("datetime")
    w = Window.partitionBy("station_id").orderBy(t)
    last3 = w.rangeBetween(-3 * 3600, -3 * 3600)
    last24 = w.rangeBetween(-23 * 3600, 0)
    nxt = w.rangeBetween(3600, 3600)
    return hourly.select(
        "station_id", "hour_key_id", "datetime", "humidity_perc", "press_pa",
        F.coalesce(F.col(RAIN), F.lit(0.0)).alias("rain_now"),
        (F.col("press_pa") - F.first("press_pa").over(last3)).alias("press_change_3h"),
        F.coalesce(F.sum(RAIN).over(last24), F.lit(0.0)).alias("rain_24h"),
        F.first(RAIN).over(nxt).alias("rain_next"),
    )


def rain_nowcast(hourly: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Fit a logistic model of "rain in the next hour" and score every hour.

    Training uses the hours whose next hour's rain is known, of the earliest
    ``train_fraction`` of all hourly rows; later rows are held out.  Output per
    hourly row: the predicted probability, the prediction, the outcome (null if
    it isn't known, as for each station's newest hour) and whether the row was
    held out.
    """
    from pyspark.ml import Pipeline as MLPipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    feats = ["press_change_3h", "humidity_perc", "rain_now", "rain_24h"]
    from stratus.session import shared_dir

    shared_dir(hourly.sparkSession)
    # the optimizer passes over the training rows many times: materialise them once
    data = nowcast_features(hourly).withColumn("label", (F.col("rain_next") > 0).cast("double")).checkpoint()
    # a quantile of the rows, so that a few hours with a wrong year don't move it
    split = data.agg(F.percentile_approx(F.unix_seconds("datetime"), train_fraction)).first()[0]
    known = data.filter(F.unix_seconds("datetime") <= F.lit(split)).select("label").distinct().dropna().count() if split is not None else 0
    if known == 0:
        return data.select(
            "station_id", "hour_key_id", F.lit(None).cast("double").alias("rain_prob"),
            F.lit(None).cast("boolean").alias("predicted"), F.lit(None).cast("boolean").alias("actual"),
            F.lit(None).cast("boolean").alias("held_out"),
        )
    data = data.withColumn("held_out", F.unix_seconds("datetime") > F.lit(split))
    imputed = [f"{c}_i" for c in feats]
    model = MLPipeline(stages=[
        Imputer(inputCols=feats, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]).fit(data.filter(~F.col("held_out") & F.col("label").isNotNull()))
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(data)
    return scored.select(
        "station_id", "hour_key_id",
        vector_to_array("probability")[1].alias("rain_prob"),
        (F.col("prediction") > 0.5).alias("predicted"),
        (F.col("label") > 0.5).alias("actual"),
        "held_out",
    )


#: The forecast looks a day ahead.
_AHEAD_S = 24 * 3600
_SOIL = "humidity_soil_raw"


def _soil_features(hourly: DataFrame) -> DataFrame:
    """Per hourly row: how the soil has moved of late, and its value a day later.

    Trends and means cover the hours that the station reported in the last 6 to
    240; a station without any earlier hour counts as steady.
    """
    t = F.unix_seconds("datetime")
    station = Window.partitionBy("station_id").orderBy(t)

    def last(hours: int):
        return station.rangeBetween(-hours * 3600, 0)

    def trend(hours: int):
        return F.coalesce(F.regr_slope(F.col(_SOIL), t / 3600).over(last(hours)), F.lit(0.0))

    return hourly.select(
        "station_id", "datetime", F.col(_SOIL).alias("current"),
        *[trend(h).alias(f"trend_{h}h") for h in (6, 24, 72)],
        *[(F.col(_SOIL) - F.avg(_SOIL).over(last(h))).alias(f"above_{h}h") for h in (24, 72, 240)],
        F.coalesce(F.sum(RAIN).over(last(24)), F.lit(0.0)).alias("rain_24h"),
        F.first(_SOIL).over(station.rangeBetween(_AHEAD_S, _AHEAD_S)).alias("actual"),
    )


def soil_forecast(hourly: DataFrame, split: dt.datetime, cfg: EtlConfig = DEFAULT) -> DataFrame:
    """Soil moisture 24 hours after each hourly row from ``split`` on.

    A linear model of the change over a day is fit on rows whose outcome was known
    before ``split``, with a loss that bends for outliers.  Without such rows the
    forecast is the current value.  Forecasts stay within the sensor's range and
    use no later row of the station; ``actual`` is null if the hour a day later is missing.
    """
    from pyspark.ml import Pipeline as MLPipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    from stratus.session import shared_dir

    shared_dir(hourly.sparkSession)
    rows = _soil_features(hourly).checkpoint()  # the optimizer passes over the rows many times
    before = F.unix_seconds("datetime") < F.unix_seconds(F.lit(split))
    known = rows.filter((F.unix_seconds("datetime") + _AHEAD_S < F.unix_seconds(F.lit(split))) & F.col("actual").isNotNull())
    later = rows.filter(~before)
    features = [c for c in rows.columns if c.startswith(("trend_", "above_", "rain_"))]
    if known.isEmpty():
        scored = later.withColumn("change", F.lit(0.0))
    else:
        model = MLPipeline(stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            LinearRegression(labelCol="outcome", predictionCol="change", loss="huber", regParam=0.001),
        ]).fit(known.withColumn("outcome", F.col("actual") - F.col("current")))
        scored = model.transform(later)
    forecast = F.least(F.greatest(F.col("current") + F.col("change"), F.lit(cfg.soil_min)), F.lit(cfg.soil_max))
    return scored.withColumn("forecast", forecast).select(
        "station_id", "datetime", "current", "forecast",
        soil_class(F.col("forecast"), F.lit(1), cfg).alias("forecast_class"), "actual",
    )
