"""Phones repeatedly seen together.

Two phones *meet* in a cell when each has a sighting there at most a
minute apart. Finding meetings is a band join on time within a cell; it is
turned into an equi-join by cutting time into one-minute buckets and
matching each sighting against its own and both neighbouring buckets of
the same cell. The join key (cell, minute) spreads even the busiest cell
over thousands of keys, and adaptive execution splits any key that is
still oversized. Only real meetings (pairs within the minute) are emitted,
never all pairs of a cell.

Phones seen in fewer than the required number of distinct cells cannot
reach it with anyone, so they are removed before the join. Most meetings
happen by chance in the busiest cells. A pair that meets in three cells
meets outside the two busiest ones, so the other cells are joined first, and
in these two only phones that met someone elsewhere are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.functions.timewin import MINUTE_MS
from cellsight.sources.tables import staged


def _candidate_rows(sightings: DataFrame, min_cells: int) -> DataFrame:
    """Distinct sightings of phones that were seen in enough cells."""
    rows = sightings.where("phone IS NOT NULL AND cgi IS NOT NULL AND lastTime IS NOT NULL").select("cgi", "phone", "lastTime").distinct()
    if min_cells < 2:
        return rows
    enough = rows.groupBy("phone").agg(F.count_distinct("cgi").alias("cells")).where(F.col("cells") >= min_cells)
    return rows.join(enough, "phone", "left_semi")


def _meetings(rows: DataFrame, within_ms: int) -> DataFrame:
    """Distinct (phone_a, phone_b, cgi) with phone_a < phone_b meeting in that cell."""
    bucket = F.floor(F.col("lastTime") / F.lit(within_ms))
    left = rows.select("cgi", bucket.alias("bucket"), F.col("phone").alias("phone_a"), F.col("lastTime").alias("time_a"))
    near = F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket")
    right = rows.select("cgi", near, F.col("phone").alias("phone_b"), F.col("lastTime").alias("time_b"))
    met = left.join(right, ["cgi", "bucket"]).where(
        (F.col("phone_a") < F.col("phone_b")) & (F.abs(F.col("time_a") - F.col("time_b")) <= within_ms)
    )
    return met.select("phone_a", "phone_b", "cgi").distinct()


def companion_phones(sightings: DataFrame, within_ms: int = MINUTE_MS, min_cells: int = 3) -> DataFrame:
    """Pairs of phones meeting in at least ``min_cells`` distinct cells."""
    rows = staged(_candidate_rows(sightings, min_cells), "companion-rows")
    busiest = [r["cgi"] for r in rows.groupBy("cgi").count().orderBy(F.desc("count"), "cgi").limit(min_cells - 1).collect()]
    is_busy = F.col("cgi").isin(busiest)
    elsewhere = staged(_meetings(rows.where(~is_busy), within_ms), "companion-meetings")
    phones = elsewhere.select(F.explode(F.array("phone_a", "phone_b")).alias("phone"))
    in_busy = _meetings(rows.where(is_busy).join(phones, "phone", "left_semi"), within_ms)
    met = elsewhere.unionByName(in_busy).groupBy("phone_a", "phone_b").agg(F.count(F.lit(1)).alias("cells"))
    return met.where(F.col("cells") >= min_cells)
