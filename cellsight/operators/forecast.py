"""Forecasts of the flow on each road for the windows of a coming day."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsight.functions.timewin import TWENTY_MINUTES_MS

DAY_MS = 86_400_000
#: What a forecast is made of: the day before, the usual flow of the time of day, that of the hours around it, and the road's level.
FEATURES = ["day_before", "usual", "usual_around", "level"]
#: Windows on either side that count as around a window.
AROUND = 3


def _with_features(flows: DataFrame) -> DataFrame:
    """Add the features of each (road, day, slot), all taken from earlier days."""
    earlier = Window.partitionBy("road_code", "slot").orderBy("day")
    same_day = Window.partitionBy("road_code", "day")
    usual = F.avg("phones").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    rows = flows.withColumns({"day_before": F.lag("phones").over(earlier).cast("double"), "usual": usual})
    around = F.avg("usual").over(same_day.orderBy("slot").rowsBetween(-AROUND, AROUND))
    return rows.withColumns({"usual_around": around, "level": F.avg("usual").over(same_day)})


def road_flow_forecast(flows: DataFrame, roads: DataFrame, day_start_ms: int, history_days: int = 6, size_ms: int = TWENTY_MINUTES_MS) -> DataFrame:
    """Forecast distinct phones per road and window of the day that begins at ``day_start_ms``.

    ``flows`` has road_code, window_start and phones; a window without a row
    had none. A linear model learns from the ``history_days`` days before how
    a day's flow follows from those before it. The day itself gives only the
    ``phones`` to compare with. ``history_days`` must be at least 2.
    """
    if history_days < 2:
        raise ValueError("a forecast needs at least two days of history")
    first = day_start_ms - history_days * DAY_MS
    starts = F.sequence(F.lit(first), F.lit(day_start_ms + DAY_MS - size_ms), F.lit(size_ms))
    grid = roads.where("road_code IS NOT NULL").select("road_code").distinct().withColumn("window_start", F.explode(starts))
    day = F.floor((F.col("window_start") - first) / DAY_MS)
    rows = grid.join(flows, ["road_code", "window_start"], "left").select(
        "road_code", "window_start", F.coalesce("phones", F.lit(0)).alias("phones"),
        day.alias("day"), ((F.col("window_start") - first) % DAY_MS).alias("slot"),
    )
    rows = _with_features(rows).where("day > 0")
    learned = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.where(F.col("day") < history_days))
    model = LinearRegression(labelCol="phones", regParam=0.01, solver="normal").fit(learned)
    forecast = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients, strict=True):
        forecast = forecast + F.col(name) * float(weight)
    coming = rows.where(F.col("day") == history_days)
    return coming.select("road_code", "window_start", "phones", F.greatest(F.lit(0.0), forecast).alias("forecast"))
