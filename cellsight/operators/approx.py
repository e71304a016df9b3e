"""Approximate counts with bounded error, cheap enough for continuous monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.functions.timewin import TWENTY_MINUTES_MS, window_start

#: log2 of the number of buckets of the distinct-count sketches (Apache
#: DataSketches HLL). 14 gives about 0.8% relative standard error on large
#: groups; small groups stay in the sketch's exact list mode, so a cell with a
#: handful of phones is counted exactly. A sketch never exceeds 16 KB.
DEFAULT_LG_K = 14


def distinct_estimate(col: str, lg_k: int = DEFAULT_LG_K) -> F.Column:
    """Mergeable distinct-count estimate of string ``col`` (nulls ignored).

    The sketch skips empty strings, so every value gets a one-character
    prefix first; the mapping stays one-to-one and ``""`` counts as a value.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(col)), lg_k)).cast("double")


def approx_distinct_phones_per_cell(sightings: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    return (
        sightings.where(F.col("cgi").isNotNull())
        .groupBy("cgi")
        .agg(distinct_estimate("phone", lg_k).alias("phones_estimate"))
    )


def approx_road_window_phones(
    sightings: DataFrame, cells: DataFrame, size_ms: int = TWENTY_MINUTES_MS, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    road_cells = cells.where(F.col("road_code").isNotNull()).select("cgi", "road_code")
    rows = sightings.where(F.col("lastTime").isNotNull()).join(road_cells, "cgi")
    rows = rows.withColumn("window_start", window_start(F.col("lastTime"), size_ms))
    return rows.groupBy("road_code", "window_start").agg(
        F.count(F.lit(1)).alias("records"),
        distinct_estimate("phone", lg_k).alias("phones_estimate"),
    )


def heavy_phones(sightings: DataFrame, min_share: float = 0.001, max_missed_share: float = 0.0005) -> DataFrame:
    """Phones holding at least ``min_share`` of all (non-null phone) sightings.

    Two passes with bounded memory and no full group-by over all phones:
    a mergeable frequent-items summary (Misra-Gries style, at most
    ``1 / max_missed_share`` counters per task) proposes every phone above
    ``max_missed_share``; the candidates, bounded by the same number, are
    then counted exactly. Phones are reported from the midpoint of the two
    shares, so every phone at ``min_share`` or more is reported and none
    below ``max_missed_share``; shares are exact.
    """
    rows = sightings.where(F.col("phone").isNotNull()).select("phone")
    candidates = rows.stat.freqItems(["phone"], support=max_missed_share).first()[0]
    total = rows.count()
    if total == 0 or not candidates:
        return rows.sparkSession.createDataFrame([], "phone string, share_estimate double")
    cutoff = (min_share + max_missed_share) / 2.0
    counts = rows.where(F.col("phone").isin(list(candidates))).groupBy("phone").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("phone", (F.col("n") / F.lit(total)).alias("share_estimate")).where(
        F.col("share_estimate") >= cutoff
    )
