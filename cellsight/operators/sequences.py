"""Ordered per-phone sequences: visits, moves, trips and sessions.

A phone's sequence is its sightings ordered by time, then cell. Looking at
"the previous row" or numbering runs would normally need one window
partition per phone, which puts a heavily seen handset (a test phone, a
fleet tracker) into a single task. Here every sequence is cut into time
chunks instead:

1. window functions run per (phone, chunk), so a hot phone is spread over
   many tasks;
2. one small summary row per (phone, chunk) carries the chunk's last row
   and its run count; a window over these summaries (one row per chunk,
   not per sighting) gives each chunk what came before it;
3. a join on (phone, chunk) stitches the two together.

The result is exactly what a single ordered pass over each phone would
give, for any chunk size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellsight.functions.timewin import DAY_MS, HALF_HOUR_MS, HOUR_MS, TWENTY_MINUTES_MS, window_start
from cellsight.operators.medians import lower_medians
from cellsight.sources.tables import staged

#: Default chunk length of a sequence (epoch milliseconds).
DEFAULT_CHUNK_MS = 6 * HOUR_MS
#: A chunk with more rows of a key than this is cut into parts of about this many rows.
DEFAULT_TARGET_ROWS = 2_000_000
#: Shortest part of a crowded chunk.
MIN_CHUNK_MS = 1_000
#: Above this many crowded chunks, they are joined by a shuffle instead of being broadcast.
MAX_BROADCAST_CHUNKS = 100_000


def clean_sequence_rows(sightings: DataFrame, keys: Sequence[str] = ("phone",)) -> DataFrame:
    """Rows with non-null keys, cell and time, one per distinct (keys, cgi, lastTime)."""
    cols = [*keys, "cgi", "lastTime"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return sightings.where(cond).select(*cols).distinct()


def _chunked(rows: DataFrame, keys: Sequence[str], chunk_ms: int) -> DataFrame:
    """Add ``_chunk`` and cluster rows by (keys, chunk), unless already done.

    Hash-partitioning by (keys, chunk) once lets the window functions, the
    joins with per-chunk summaries and any dedup on a superset of these
    columns reuse the same partitioning instead of shuffling the rows again.
    """
    if "_chunk" in rows.columns:
        return rows
    rows = rows.withColumn("_chunk", F.floor(F.col("lastTime") / F.lit(chunk_ms)))
    return rows.repartition(*keys, "_chunk")


def _crowded_chunks(rows: DataFrame, keys: list[str], chunk_ms: int, target_rows: int) -> DataFrame:
    """The chunks of ``chunk_ms`` that hold over ``target_rows`` rows of a key, and the parts to cut them into."""
    stats = [F.count(F.lit(1)).alias("_n"), F.min("lastTime").alias("_from"), F.max("lastTime").alias("_to")]
    part = F.ceil((F.col("_to") - F.col("_from") + 1) / F.ceil(F.col("_n") / F.lit(target_rows)))
    counted = rows.groupBy(*keys, "_base").agg(*stats).where(F.col("_n") > target_rows)
    return counted.select(*keys, "_base", "_from", F.greatest(F.lit(MIN_CHUNK_MS), part).cast("long").alias("_part_ms"))


def sequence_rows(
    sightings: DataFrame,
    keys: Sequence[str] = ("phone",),
    chunk_ms: int = DEFAULT_CHUNK_MS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Distinct sequence rows, chunked and clustered by (keys, chunk) with a single shuffle.

    Every key is cut into chunks of ``chunk_ms``. One that holds over
    ``target_rows`` rows of a key is cut further, by what it holds itself, so
    a few rows with broken clocks change nothing. Such chunks are counted
    before they are broadcast; there are at most rows / target rows of them.
    """
    keys = list(keys)
    cols = [*keys, "cgi", "lastTime"]
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    rows = sightings.where(cond).select(*cols)
    rows = rows.withColumn("_base", F.floor(F.col("lastTime") / F.lit(chunk_ms)))
    crowded = _crowded_chunks(rows, keys, chunk_ms, target_rows)
    n_crowded = crowded.count()
    start = F.col("_base") * F.lit(chunk_ms)
    if n_crowded:
        sized = F.broadcast(crowded) if n_crowded <= MAX_BROADCAST_CHUNKS else crowded
        rows = rows.join(sized, [*keys, "_base"], "left")
        within = F.floor((F.col("lastTime") - F.col("_from")) / F.col("_part_ms")) * F.col("_part_ms")
        start = F.coalesce(F.col("_from") + within, start)
    rows = rows.withColumn("_chunk", start).select(*cols, "_chunk")
    return rows.repartition(*keys, "_chunk").dropDuplicates([*cols, "_chunk"])


def add_previous(rows: DataFrame, keys: Sequence[str], chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Add ``prev_cgi`` and ``prev_time``: the previous row of the same key's sequence."""
    keys = list(keys)
    rows = _chunked(rows, keys, chunk_ms)
    order = [F.col("lastTime"), F.col("cgi")]
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    rows = rows.withColumn("_prev", F.lag(F.struct("lastTime", "cgi")).over(local))
    summary = rows.groupBy(*keys, "_chunk").agg(F.max(F.struct("lastTime", "cgi")).alias("_last"))
    summary = summary.withColumn(
        "_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk"))
    ).select(*keys, "_chunk", "_before")
    joined = rows.join(summary, [*keys, "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_before"))
    return joined.withColumn("prev_cgi", prev.getField("cgi")).withColumn("prev_time", prev.getField("lastTime")).drop(
        "_prev", "_before"
    )


def add_run_number(
    rows: DataFrame, keys: Sequence[str], flag_col: str, out_col: str, chunk_ms: int = DEFAULT_CHUNK_MS
) -> DataFrame:
    """Add ``out_col``: the running count of true ``flag_col`` values along each sequence."""
    keys = list(keys)
    rows = _chunked(rows, keys, chunk_ms)
    flag = F.col(flag_col).cast("long")
    local = Window.partitionBy(*keys, "_chunk").orderBy("lastTime", "cgi").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.sum(flag).over(local))
    totals = rows.groupBy(*keys, "_chunk").agg(F.sum(flag).alias("_total"))
    totals = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_total").over(Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(*keys, "_chunk", "_offset")
    return rows.join(totals, [*keys, "_chunk"]).withColumn(out_col, F.col("_local") + F.col("_offset")).drop(
        "_local", "_offset"
    )


def phone_trajectory(
    sightings: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Each phone's visits: maximal runs of consecutive sightings in one cell."""
    rows = add_previous(sequence_rows(sightings, ["phone"], chunk_ms, target_rows), ["phone"], chunk_ms)
    rows = rows.withColumn("_new", F.col("prev_cgi").isNull() | (F.col("prev_cgi") != F.col("cgi")))
    rows = add_run_number(rows, ["phone"], "_new", "visit_no", chunk_ms)
    return rows.groupBy("phone", "visit_no").agg(
        F.first("cgi").alias("cgi"),
        F.min("lastTime").alias("first_time"),
        F.max("lastTime").alias("last_time"),
        F.count(F.lit(1)).alias("sightings"),
    ).select("phone", F.col("visit_no").cast("int").alias("visit_no"), "cgi", "first_time", "last_time", "sightings")


def moves(
    sightings: DataFrame, max_gap_ms: int, chunk_ms: int = DEFAULT_CHUNK_MS, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Consecutive sequence rows in different cells at most ``max_gap_ms`` apart."""
    rows = add_previous(sequence_rows(sightings, ["phone"], chunk_ms, target_rows), ["phone"], chunk_ms)
    gap = F.col("lastTime") - F.col("prev_time")
    return rows.where(
        F.col("prev_cgi").isNotNull() & (F.col("prev_cgi") != F.col("cgi")) & (gap <= max_gap_ms)
    ).select(
        "phone", F.col("prev_cgi").alias("from_cgi"), F.col("cgi").alias("to_cgi"), F.col("prev_time").alias("from_time"), gap.alias("gap_ms")
    )


def cell_transitions(sightings: DataFrame, max_gap_ms: int = HALF_HOUR_MS, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    return moves(sightings, max_gap_ms, chunk_ms).groupBy("from_cgi", "to_cgi").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("phone").alias("phones")
    )


def dwell_per_cell(sightings: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Number of visits of each cell, and their total, longest and median duration."""
    dwell = F.col("last_time") - F.col("first_time")
    visits = staged(phone_trajectory(sightings, chunk_ms).select("cgi", dwell.alias("dwell")), "visits")
    totals = visits.groupBy("cgi").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("dwell").alias("total_dwell_ms"), F.max("dwell").alias("max_dwell_ms")
    )
    medians = lower_medians(visits, ["cgi"], "dwell").select("cgi", F.col("median").alias("median_dwell_ms"))
    return totals.join(medians, "cgi")


def approx_dwell_quantiles(sightings: DataFrame, accuracy: int = 1000, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Approximate median and 90th percentile of dwell per cell (rank error about n/accuracy)."""
    visits = phone_trajectory(sightings, chunk_ms).withColumn("dwell", F.col("last_time") - F.col("first_time"))
    q = visits.groupBy("cgi").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx("dwell", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("cgi", "visits", F.col("q")[0].alias("p50_dwell_ms"), F.col("q")[1].alias("p90_dwell_ms"))


def road_moves(sightings: DataFrame, cells: DataFrame, max_gap_ms: int, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Moves between cells of the same highway, with its ``road_code`` and the km markers of both cells."""
    roads = cells.where(F.col("road_code").isNotNull())
    starts = roads.select(F.col("cgi").alias("from_cgi"), "road_code", F.col("km_marker").alias("from_km"))
    ends = roads.select(F.col("cgi").alias("to_cgi"), F.col("road_code").alias("to_road"), F.col("km_marker").alias("to_km"))
    found = moves(sightings, max_gap_ms, chunk_ms).join(starts, "from_cgi").join(ends, "to_cgi")
    return found.where(F.col("road_code") == F.col("to_road")).drop("to_road")


def segment_travel_times(
    sightings: DataFrame, cells: DataFrame, max_gap_ms: int = 2 * HOUR_MS, chunk_ms: int = DEFAULT_CHUNK_MS
) -> DataFrame:
    """Travel times between consecutive cells of the same highway."""
    segment = ["road_code", "from_cgi", "to_cgi"]
    found = staged(road_moves(sightings, cells, max_gap_ms, chunk_ms).select(*segment, "gap_ms"), "road-moves")
    totals = found.groupBy(*segment).agg(F.count(F.lit(1)).alias("moves"), F.min("gap_ms").alias("min_ms"), F.max("gap_ms").alias("max_ms"))
    medians = lower_medians(found, segment, "gap_ms").select(*segment, F.col("median").alias("median_ms"))
    return totals.join(medians, segment).select(*segment, "moves", "min_ms", "median_ms", "max_ms")


def speed_windows(
    sightings: DataFrame,
    cells: DataFrame,
    size_ms: int = TWENTY_MINUTES_MS,
    max_gap_ms: int = 2 * HOUR_MS,
    chunk_ms: int = DEFAULT_CHUNK_MS,
) -> DataFrame:
    """Median speed on each highway and direction per window, next to the median over all time.

    A move between two cells of a highway goes ``up`` if it follows the km
    markers, else ``down``, and counts in the window of its first sighting.
    Moves without a time or a distance between their cells have no speed.
    """
    moved = road_moves(sightings, cells, max_gap_ms, chunk_ms).where("gap_ms > 0")
    km = F.col("to_km") - F.col("from_km")
    finite = ~F.isnan(km) & (F.abs(km) < float("inf")) & (km != 0)
    way = ["road_code", "direction"]
    speeds = staged(
        moved.where(finite).select(
            "road_code",
            F.when(km > 0, "up").otherwise("down").alias("direction"),
            window_start(F.col("from_time"), size_ms).alias("window_start"),
            (F.abs(km) / (F.col("gap_ms") / HOUR_MS)).alias("kmh"),
        ),
        "road-speeds",
    )
    usual = lower_medians(speeds, way, "kmh").select(*way, F.col("median").alias("typical_kmh"))
    windows = lower_medians(speeds, [*way, "window_start"], "kmh").join(usual, way)
    return windows.select(*way, "window_start", F.col("n").alias("moves"), F.col("median").alias("speed_kmh"), "typical_kmh")


def highway_trips(
    sightings: DataFrame,
    cells: DataFrame,
    max_gap_ms: int = HALF_HOUR_MS,
    chunk_ms: int = DEFAULT_CHUNK_MS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Each phone's trips per highway: runs of road sightings with gaps of at most ``max_gap_ms``."""
    roads = cells.where(F.col("road_code").isNotNull()).select("cgi", "road_code", "km_marker")
    on_road = sightings.join(roads.select("cgi", "road_code"), "cgi")
    rows = add_previous(
        sequence_rows(on_road, ["phone", "road_code"], chunk_ms, target_rows), ["phone", "road_code"], chunk_ms
    )
    rows = rows.withColumn(
        "_new", F.col("prev_time").isNull() | ((F.col("lastTime") - F.col("prev_time")) > max_gap_ms)
    )
    rows = add_run_number(rows, ["phone", "road_code"], "_new", "_trip", chunk_ms)
    trips = rows.groupBy("phone", "road_code", "_trip").agg(
        F.min(F.struct("lastTime", "cgi")).alias("first"),
        F.max(F.struct("lastTime", "cgi")).alias("last"),
        F.count(F.lit(1)).alias("sightings"),
    )
    km = roads.select("cgi", "km_marker")
    trips = trips.select(
        "phone",
        "road_code",
        F.col("first.lastTime").alias("trip_start"),
        F.col("last.lastTime").alias("trip_end"),
        F.col("first.cgi").alias("entry_cgi"),
        F.col("last.cgi").alias("exit_cgi"),
        "sightings",
    )
    trips = trips.join(km.toDF("entry_cgi", "entry_km"), "entry_cgi").join(km.toDF("exit_cgi", "exit_km"), "exit_cgi")
    return trips.select(
        "phone", "road_code", "trip_start", "trip_end", "entry_cgi", "exit_cgi", "sightings",
        F.abs(F.col("exit_km") - F.col("entry_km")).alias("km"),
    )


def road_od_matrix(trips: DataFrame) -> DataFrame:
    return trips.groupBy("road_code", "entry_cgi", "exit_cgi").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("phone").alias("phones")
    )


def highway_peak_load(trips: DataFrame) -> DataFrame:
    """For each highway and UTC day, the most phones with a trip under way at one moment, and the first such moment.

    Trips of one phone on a road never overlap, so phones are counted by adding one where a trip starts and taking one
    away after its end. Running totals are taken minute by minute, then over the minutes of a day: no task needs all
    trips of a busy road.
    """
    day_of = {c: F.col(c) - F.pmod(F.col(c), F.lit(DAY_MS)) for c in ("trip_start", "trip_end")}
    days = trips.select("road_code", "trip_start", "trip_end", F.explode(F.sequence(*day_of.values(), F.lit(DAY_MS))).alias("day_start"))
    begins = F.struct(F.greatest("trip_start", "day_start").alias("at"), F.lit(1).alias("change"))
    ends = F.struct((F.col("trip_end") + 1).alias("at"), F.lit(-1).alias("change"))
    changes = days.select("road_code", "day_start", F.inline(F.array(begins, ends))).where(F.col("at") < F.col("day_start") + DAY_MS)
    minute = ["road_code", "day_start", F.floor((F.col("at") - F.col("day_start")) / 60_000).alias("minute")]
    moments = changes.groupBy(*minute, "at").agg(F.sum("change").alias("change"))
    in_minute = Window.partitionBy("road_code", "day_start", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("phones", F.sum("change").over(in_minute))
    minutes = running.groupBy("road_code", "day_start", "minute").agg(
        F.max(F.struct("phones", (-F.col("at")).alias("before"))).alias("peak"), F.sum("change").alias("change")
    )
    earlier = Window.partitionBy("road_code", "day_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = minutes.select("road_code", "day_start", (F.col("peak.phones") + carried).alias("phones"), "peak.before")
    best = peaks.groupBy("road_code", "day_start").agg(F.max(F.struct("phones", "before")).alias("peak"))
    return best.select("road_code", "day_start", "peak.phones", (-F.col("peak.before")).alias("peak_time"))


def sessions(
    records: DataFrame, max_gap_ms: int = HALF_HOUR_MS, chunk_ms: int = DEFAULT_CHUNK_MS, target_rows: int = DEFAULT_TARGET_ROWS
) -> DataFrame:
    """Activity sessions per phone: runs whose consecutive gaps are at most ``max_gap_ms``."""
    rows = add_previous(sequence_rows(records, ["phone"], chunk_ms, target_rows), ["phone"], chunk_ms)
    rows = rows.withColumn(
        "_new", F.col("prev_time").isNull() | ((F.col("lastTime") - F.col("prev_time")) > max_gap_ms)
    )
    rows = add_run_number(rows, ["phone"], "_new", "_session", chunk_ms)
    return rows.groupBy("phone", "_session").agg(
        F.min("lastTime").alias("session_start"),
        F.max("lastTime").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("cgi").alias("cells"),
    ).drop("_session")
