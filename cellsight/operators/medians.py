"""Exact medians of large groups without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Approximate quantiles are off by at most 1 / ACCURACY of a group's rows.
ACCURACY = 1000


def lower_medians(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The ceil(n/2)-th smallest value of each group: the keys, ``n`` and ``median``.

    Approximate quantiles on either side of the middle give a range that is
    sure to hold the median. Values below it are only counted, those above it
    left out, and the few within it are counted one by one in order.
    ``values`` is read twice, so store it if it is costly. Keys and values
    must not be null.
    """
    keys = list(keys)
    margin = 4 / ACCURACY
    quantiles = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], ACCURACY)
    ranges = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), quantiles.alias("_range"))
    near = values.join(ranges, keys).where(F.col(value) <= F.col("_range")[1])
    within = F.when(F.col(value) >= F.col("_range")[0], F.col(value))
    counted = near.groupBy(*keys, "_n", within.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    up_to = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(F.col("_value").asc_nulls_first()))
    reached = counted.withColumn("_up_to", up_to).where(F.col("_value").isNotNull() & (F.col("_up_to") * 2 >= F.col("_n")))
    return reached.groupBy(*keys).agg(F.first("_n").alias("n"), F.min("_value").alias("median"))
