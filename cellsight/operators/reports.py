"""Per-cell visitor reports from observations.

An observation says a phone was seen in a cell, with the phone's origin
(type 1 local, 2 same province, 3 other province, 4 international, and a
name) and whether it counts as resident there. Reports count *users*, i.e.
distinct phones, by default; an additive mode counts one per observation.
A phone is a non-resident of a group when any of its rows there says
``is_resident = false``; a null flag never counts.

Distinct counts are computed as two aggregations: first one row per
(group, phone) with its non-resident flag, then counts per group. Both are
hash aggregations with map-side partial aggregation, so a busy cell's many
repeated rows are combined before the shuffle. Phone lists are built from
the already distinct (cell, phone) rows; they are the only per-cell arrays
and are optional next to the flat counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsight.functions.formatting import nonresident_flag, origin_key
from cellsight.schemas import ORIGIN_COUNTER

ORIGIN_GROUP = ["cgi", "origin_type", "origin_name"]


def single_observation_reports(observations: DataFrame) -> DataFrame:
    """One report per observation: a one-origin map entry and a one-phone list."""
    return observations.select(
        "cgi",
        origin_key(F.col("origin_type"), F.col("origin_name")).alias("origin_key"),
        "origin_type",
        "origin_name",
        F.lit(1).cast("long").alias("users"),
        nonresident_flag(F.col("is_resident")).cast("long").alias("nonresidents"),
        F.array("phone").alias("phones"),
    )


def _phone_flags(observations: DataFrame, group: list[str]) -> DataFrame:
    """One row per (group, phone): is the phone a non-resident there?"""
    return observations.groupBy(*group, "phone").agg(
        F.max(F.coalesce(~F.col("is_resident"), F.lit(False))).alias("nonresident")
    )


def distinct_counts(observations: DataFrame, group: list[str]) -> DataFrame:
    """Distinct phones and distinct non-resident phones per group (nulls form groups)."""
    flags = _phone_flags(observations, group)
    return flags.groupBy(*group).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("nonresident")).alias("nonresidents"),
    )


def origin_counts(observations: DataFrame) -> DataFrame:
    """Users and non-resident users per cell and origin."""
    return distinct_counts(observations, ORIGIN_GROUP)


def origin_counts_additive(observations: DataFrame) -> DataFrame:
    """Observations and non-resident observations per cell and origin."""
    return observations.groupBy(*ORIGIN_GROUP).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_resident") == F.lit(False)).alias("nonresidents"),
    )


def origin_counts_rollup(observations: DataFrame) -> DataFrame:
    """Distinct counts at four levels: origin, origin type, cell and all.

    Observations are first reduced to one row per (origin group, phone)
    with its non-resident flag; a ``ROLLUP`` over that then counts each
    phone once per group at every level. ``grouping_id`` tells rolled-up
    nulls from data nulls and names the level.
    """
    flags = _phone_flags(observations, ORIGIN_GROUP)
    rolled = flags.rollup(*ORIGIN_GROUP).agg(
        F.count_distinct("phone").alias("users"),
        F.count_distinct(F.when(F.col("nonresident"), F.col("phone"))).alias("nonresidents"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "origin")
        .when(F.col("_gid") == 1, "type")
        .when(F.col("_gid") == 3, "cell")
        .otherwise("all")
    )
    return rolled.select(level.alias("level"), *ORIGIN_GROUP, "users", "nonresidents")


def cell_phone_lists(observations: DataFrame) -> DataFrame:
    """Sorted distinct phones per cell, with their number."""
    distinct_pairs = observations.select("cgi", "phone").distinct()
    return distinct_pairs.groupBy("cgi").agg(
        F.count(F.lit(1)).alias("n_phones"),
        F.sort_array(F.collect_list("phone")).alias("phones"),
    )


def cell_reports(observations: DataFrame) -> DataFrame:
    """One nested report per cell: a map of origin counters and the phone list.

    A missing name and one spelled ``null`` give the same key of the map. They
    share one entry then, which counts each phone once.
    """
    keyed = observations.withColumn("key", origin_key(F.col("origin_type"), F.col("origin_name")))
    named = keyed.groupBy("cgi", "key").agg(F.min("origin_type").alias("origin_type"), F.min("origin_name").alias("origin_name"))
    counts = distinct_counts(keyed, ["cgi", "key"]).join(named, ["cgi", "key"])
    counter = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORIGIN_COUNTER.fields])
    entries = counts.select("cgi", F.struct("key", counter.alias("value")).alias("entry"))
    origins = entries.groupBy("cgi").agg(F.map_from_entries(F.sort_array(F.collect_list("entry"))).alias("origins"))
    phones = cell_phone_lists(observations).select("cgi", "phones")
    return origins.join(phones, "cgi").select("cgi", "origins", "phones")


def nonresident_share_per_cell(observations: DataFrame) -> DataFrame:
    counts = distinct_counts(observations, ["cgi"])
    return counts.withColumn("share", F.col("nonresidents") / F.col("users"))


def origin_mix_per_road(observations: DataFrame, cells: DataFrame) -> DataFrame:
    """Distinct visitors by origin type per highway, from observations in its cells."""
    road_cells = cells.where(F.col("road_code").isNotNull()).select("cgi", "road_code")
    joined = observations.join(road_cells, "cgi")
    return distinct_counts(joined, ["road_code", "origin_type"])
