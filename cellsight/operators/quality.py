"""Data-quality checks for the record store, the cell catalogue and watchlists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsight.functions.timewin import STUDY_WEEK_END_MS, STUDY_WEEK_START_MS

#: Issue names of the record store checks, in report order.
RECORD_ISSUES = ["null_cgi", "null_phone", "null_time", "empty_phone", "padded", "out_of_span", "repeated"]
#: Status values the catalogue accepts (after trimming and lower-casing).
KNOWN_STATUSES = ["active", "retired", "planned"]


def _padded(c: Column) -> Column:
    return c.rlike(r"^[ \t]|[ \t]$")


def record_quality_checks(
    sightings: DataFrame, span_start_ms: int = STUDY_WEEK_START_MS, span_end_ms: int = STUDY_WEEK_END_MS
) -> DataFrame:
    """Rows with each kind of defect; every issue gets a row, 0 included.

    Row-level issues are counted in one aggregation. Repeats are counted
    by grouping identical rows (nulls equal) and summing the copies beyond
    the first, a second aggregation with map-side combining.
    """
    cgi, phone, t = F.col("cgi"), F.col("phone"), F.col("lastTime")
    row_level = sightings.agg(
        F.count_if(cgi.isNull()).alias("null_cgi"),
        F.count_if(phone.isNull()).alias("null_phone"),
        F.count_if(t.isNull()).alias("null_time"),
        F.count_if(phone == "").alias("empty_phone"),
        F.count_if(F.coalesce(_padded(cgi), F.lit(False)) | F.coalesce(_padded(phone), F.lit(False))).alias("padded"),
        F.count_if(t.isNotNull() & ((t < span_start_ms) | (t >= span_end_ms))).alias("out_of_span"),
    )
    repeated = (
        sightings.groupBy("cgi", "lastTime", "phone")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated"))
    )
    issues = [c for c in RECORD_ISSUES if c != "repeated"]
    stacked = row_level.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("issue"), F.col(c).cast("long").alias("rows")) for c in issues])).alias("x")
    ).select("x.issue", "x.rows")
    return stacked.unionByName(repeated.select(F.lit("repeated").alias("issue"), F.col("repeated").alias("rows")))


def unknown_cell_records(sightings: DataFrame, cells: DataFrame) -> DataFrame:
    """Store cells the catalogue does not know, with their records and phones.

    The store is aggregated per cell first, so the anti-join only sees one
    row per cell.
    """
    per_cell = (
        sightings.where(F.col("cgi").isNotNull())
        .groupBy("cgi")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("phone").alias("phones"))
    )
    return per_cell.join(cells.select("cgi"), "cgi", "left_anti")


def cell_catalog_checks(cells: DataFrame) -> DataFrame:
    """One row per (cell, issue) found in the catalogue."""
    status = F.lower(F.trim(F.col("status")))
    expected_id = F.concat(F.col("enb_id").cast("string"), F.lit("-"), F.col("sector").cast("string"))
    checks = {
        "no_position": F.col("lat").isNull() | F.col("lon").isNull(),
        "zero_position": (F.col("lat") == 0) & (F.col("lon") == 0),
        "id_mismatch": F.col("cgi") != expected_id,
        "unknown_status": F.col("status").isNull() | ~status.isin(KNOWN_STATUSES),
        "road_without_km": F.col("road_code").isNotNull() & F.col("km_marker").isNull(),
    }
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return cells.select("cgi", F.explode(F.array_compact(flagged)).alias("issue"))


def watchlist_cleanup(watchlists: DataFrame, cells: DataFrame) -> DataFrame:
    """One entry per (normalised list, trimmed cell), flagged when not catalogued."""
    normalised = watchlists.where(F.col("cgi").isNotNull()).select(
        F.lower(F.trim(F.col("list_name"))).alias("list_name"),
        F.regexp_replace(F.col("cgi"), r"^[ \t]+|[ \t]+$", "").alias("cgi"),
        "added_at",
    )
    entries = normalised.groupBy("list_name", "cgi").agg(
        F.count(F.lit(1)).alias("entries"), F.min("added_at").alias("first_added")
    )
    known = cells.select("cgi").distinct().withColumn("in_catalog", F.lit(True))
    return entries.join(known, "cgi", "left").select(
        "list_name", "cgi", "entries", "first_added", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")
    )


def watchlist_from_roads(cells: DataFrame, roads: Sequence[str]) -> DataFrame:
    """Active cells of the chosen roads as ``<road>-corridor`` watchlists."""
    active = F.lower(F.trim(F.col("status"))) == "active"
    return cells.where(F.col("road_code").isin(list(roads)) & active).select(
        F.concat(F.lower(F.col("road_code")), F.lit("-corridor")).alias("list_name"), "cgi", "km_marker"
    )
