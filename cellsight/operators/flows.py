"""Counts of records and distinct phones per cell, road or list over time.

All counts are hash aggregations with map-side partial aggregation. A
distinct count next to a plain count is planned by Spark as two
aggregation steps keyed on (group, phone), so a hot cell is spread over
its windows and phones instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsight.functions.timewin import (
    HOUR_MS,
    STUDY_WEEK_END_MS,
    STUDY_WEEK_START_MS,
    TWENTY_MINUTES_MS,
    utc_day,
    window_start,
)


def _timed(sightings: DataFrame) -> DataFrame:
    return sightings.where(F.col("cgi").isNotNull() & F.col("lastTime").isNotNull())


def _counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("phone").alias("phones"),
    )


def cell_window_counts(sightings: DataFrame, size_ms: int = TWENTY_MINUTES_MS) -> DataFrame:
    """Records and distinct phones per cell and fixed window."""
    rows = _timed(sightings).withColumn("window_start", window_start(F.col("lastTime"), size_ms))
    return _counts(rows, ["cgi", "window_start"])


def sliding_window_counts(
    sightings: DataFrame, size_ms: int = HOUR_MS, slide_ms: int = TWENTY_MINUTES_MS
) -> DataFrame:
    """Records and distinct phones per cell in windows of ``size_ms`` every ``slide_ms``.

    Each row is assigned to the ``size_ms / slide_ms`` windows that hold it.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    copies = size_ms // slide_ms
    rows = _timed(sightings).withColumn("_last", window_start(F.col("lastTime"), slide_ms))
    rows = rows.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    rows = rows.withColumn("window_start", F.col("_last") - F.col("_k").cast("long") * slide_ms)
    return _counts(rows, ["cgi", "window_start"])


def cell_daily_visitors(sightings: DataFrame) -> DataFrame:
    rows = _timed(sightings).withColumn("day", utc_day(F.col("lastTime")))
    return _counts(rows, ["cgi", "day"])


def road_window_counts(sightings: DataFrame, cells: DataFrame, size_ms: int = TWENTY_MINUTES_MS) -> DataFrame:
    """Records and distinct phones per highway and window (a phone counts once per road)."""
    road_cells = cells.where(F.col("road_code").isNotNull()).select("cgi", "road_code")
    rows = sightings.where(F.col("lastTime").isNotNull()).join(road_cells, "cgi")
    rows = rows.withColumn("window_start", window_start(F.col("lastTime"), size_ms))
    return _counts(rows, ["road_code", "window_start"])


def watchlist_window_counts(sightings: DataFrame, watchlists: DataFrame, size_ms: int = TWENTY_MINUTES_MS) -> DataFrame:
    """Records and distinct phones per named list and window.

    Each list's cells are made distinct first, so a record counts once per
    list even when its cell is listed twice.
    """
    entries = watchlists.where(F.col("cgi").isNotNull()).select("list_name", "cgi").distinct()
    rows = sightings.where(F.col("lastTime").isNotNull()).join(entries, "cgi")
    rows = rows.withColumn("window_start", window_start(F.col("lastTime"), size_ms))
    return _counts(rows, ["list_name", "window_start"])


def cell_phone_totals(sightings: DataFrame) -> DataFrame:
    """Distinct phones per cell over the whole store."""
    return sightings.where(F.col("cgi").isNotNull()).groupBy("cgi").agg(F.count_distinct("phone").alias("phones"))


def top_cells_by_visitors(sightings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cells with the most distinct phones; ties by cell id.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k, so only
    ``k`` rows per partition reach the final step.
    """
    top = cell_phone_totals(sightings).orderBy(F.col("phones").desc(), F.col("cgi").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("phones").desc(), F.col("cgi").asc())),
    )
    return ranked.select("rank", "cgi", "phones")


def peak_window_per_cell(sightings: DataFrame) -> DataFrame:
    """Per cell, the 20-minute window with the most distinct phones (earliest on ties)."""
    counts = cell_window_counts(sightings)
    best = counts.groupBy("cgi").agg(
        F.max(F.struct(F.col("phones"), (-F.col("window_start")).alias("neg_start"))).alias("best")
    )
    return best.select("cgi", (-F.col("best.neg_start")).alias("window_start"), F.col("best.phones").alias("phones"))


def records_per_phone(sightings: DataFrame) -> DataFrame:
    return sightings.where(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("cgi").alias("cells"),
        F.min("lastTime").alias("first_time"),
        F.max("lastTime").alias("last_time"),
    )


def latest_cell_per_phone(sightings: DataFrame) -> DataFrame:
    """Each phone's row with the greatest time; the smallest cell id on ties."""
    rows = sightings.where(F.col("phone").isNotNull() & F.col("cgi").isNotNull() & F.col("lastTime").isNotNull())
    best = rows.groupBy("phone").agg(
        F.min(F.struct((-F.col("lastTime")).alias("neg_time"), F.col("cgi"))).alias("best")
    )
    return best.select("phone", F.col("best.cgi").alias("cgi"), (-F.col("best.neg_time")).alias("lastTime"))


def silent_watch_cells(
    sightings: DataFrame,
    watchlists: DataFrame,
    start_ms: int = STUDY_WEEK_START_MS,
    end_ms: int = STUDY_WEEK_END_MS,
    size_ms: int = TWENTY_MINUTES_MS,
) -> DataFrame:
    """(watched cell, window) pairs of the period with no sighting at all.

    The grid is generated per watched cell (a bounded sequence of windows,
    not a join), then the windows that do have sightings are removed with
    an anti-join.
    """
    watched = watchlists.where(F.col("cgi").isNotNull()).select("cgi").distinct()
    grid = watched.select(
        "cgi", F.explode(F.sequence(F.lit(start_ms), F.lit(end_ms - size_ms), F.lit(size_ms))).alias("window_start")
    )
    seen = (
        sightings.where((F.col("lastTime") >= start_ms) & (F.col("lastTime") < end_ms))
        .join(watched, "cgi", "left_semi")
        .select("cgi", window_start(F.col("lastTime"), size_ms).alias("window_start"))
        .distinct()
    )
    return grid.join(seen, ["cgi", "window_start"], "left_anti")


def home_cells(sightings: DataFrame, night_start_hour: int = 22, night_end_hour: int = 6) -> DataFrame:
    """Each phone's home cell: the cell with the most night-time sightings (UTC hours).

    Night covers hours ``night_start_hour`` to 23 and 0 to ``night_end_hour - 1``.
    Ties go to the smallest cell id. ``nights`` is the number of distinct
    nights with a sighting in that cell; a night runs over midnight and counts
    once. Two aggregations with map-side
    combining: per (phone, cell), then the best cell per phone, so a heavily
    seen phone never gathers its rows in one place.
    """
    hour = F.floor(F.pmod(F.col("lastTime"), F.lit(86_400_000)) / 3_600_000)
    night = (hour >= night_start_hour) | (hour < night_end_hour)
    rows = sightings.where(
        F.col("phone").isNotNull() & F.col("cgi").isNotNull() & F.col("lastTime").isNotNull() & night
    )
    per_cell = rows.groupBy("phone", "cgi").agg(
        F.count(F.lit(1)).alias("night_sightings"),
        F.count_distinct(F.floor((F.col("lastTime") + (24 - night_start_hour) * 3_600_000) / 86_400_000)).alias("nights"),
    )
    best = per_cell.groupBy("phone").agg(
        F.min(F.struct((-F.col("night_sightings")).alias("neg"), F.col("cgi"), F.col("nights"))).alias("b")
    )
    return best.select(
        "phone", F.col("b.cgi").alias("cgi"), (-F.col("b.neg")).alias("night_sightings"), F.col("b.nights").alias("nights")
    )


def city_to_city_flow(sightings: DataFrame, cells: DataFrame) -> DataFrame:
    """Phones whose last city of one UTC day is ``from_city`` and of the next day ``to_city``.

    The last city of a day is that of the phone's latest sighting, ties by the
    smallest cell. The first aggregation leaves one row per phone and day.
    """
    day_ms = 86_400_000
    placed = sightings.join(cells.where("city IS NOT NULL").select("cgi", "city"), "cgi").where("phone IS NOT NULL AND lastTime IS NOT NULL")
    day = F.floor(F.col("lastTime") / day_ms) * day_ms
    latest = F.min(F.struct((-F.col("lastTime")).alias("neg"), "cgi", "city")).alias("latest")
    days = placed.groupBy("phone", day.alias("day_start")).agg(latest).select("phone", "day_start", F.col("latest.city").alias("from_city"))
    next_day = days.select("phone", (F.col("day_start") - day_ms).alias("day_start"), F.col("from_city").alias("to_city"))
    return days.join(next_day, ["phone", "day_start"]).groupBy("day_start", "from_city", "to_city").agg(F.count(F.lit(1)).alias("phones"))


def city_visitor_stays(sightings: DataFrame, observations: DataFrame, cells: DataFrame) -> DataFrame:
    """Stays of non-resident visitors in each city, by their origin there and the number of nights.

    A stay is a run of consecutive UTC days on which the phone was seen in the city; a day trip has no night. Visitors
    with several origins in a city count under each.
    """
    cities = cells.where("city IS NOT NULL").select("cgi", "city")
    foreign = observations.where("phone IS NOT NULL AND NOT is_resident").join(cities, "cgi")
    origins = foreign.select("phone", "city", "origin_type", "origin_name").distinct()
    day = F.floor(F.col("lastTime") / 86_400_000)
    seen = sightings.where("phone IS NOT NULL AND lastTime IS NOT NULL").join(cities, "cgi").select("phone", "city", day.alias("day")).distinct()
    visits = seen.join(origins.select("phone", "city").distinct(), ["phone", "city"], "left_semi")
    # Days in a row have the same difference to their number in the row.
    number = F.row_number().over(Window.partitionBy("phone", "city").orderBy("day"))
    runs = visits.withColumn("run", F.col("day") - number).groupBy("phone", "city", "run").agg((F.count(F.lit(1)) - 1).cast("int").alias("nights"))
    stays = runs.groupBy("phone", "city", "nights").agg(F.count(F.lit(1)).alias("stays"))
    return stays.join(origins, ["phone", "city"]).groupBy("city", "origin_type", "origin_name", "nights").agg(
        F.sum("stays").alias("stays"), F.count(F.lit(1)).alias("phones")
    )
