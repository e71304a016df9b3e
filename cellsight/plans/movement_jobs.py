"""Movement jobs: trajectories, transitions, dwell, trips, companions, graphs, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.operators import companions, graph, ml, sequences
from cellsight.sources.tables import read_table

#: A transition counts towards a region link when this many phones make it.
LINK_MIN_PHONES = 3


def _s(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "sightings")


def _cells(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "cell_sites")


def phone_trajectory(spark: SparkSession, d: str) -> DataFrame:
    return sequences.phone_trajectory(_s(spark, d))


def cell_transitions(spark: SparkSession, d: str) -> DataFrame:
    return sequences.cell_transitions(_s(spark, d))


def dwell_per_cell(spark: SparkSession, d: str) -> DataFrame:
    return sequences.dwell_per_cell(_s(spark, d))


def approx_dwell_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return sequences.approx_dwell_quantiles(_s(spark, d))


def segment_travel_times(spark: SparkSession, d: str) -> DataFrame:
    return sequences.segment_travel_times(_s(spark, d), _cells(spark, d))


def highway_speed_windows(spark: SparkSession, d: str) -> DataFrame:
    return sequences.speed_windows(_s(spark, d), _cells(spark, d))


def highway_trips(spark: SparkSession, d: str) -> DataFrame:
    return sequences.highway_trips(_s(spark, d), _cells(spark, d))


def road_od_matrix(spark: SparkSession, d: str) -> DataFrame:
    return sequences.road_od_matrix(sequences.highway_trips(_s(spark, d), _cells(spark, d)))


def highway_peak_load(spark: SparkSession, d: str) -> DataFrame:
    """The most phones travelling on each highway at one moment of each day, and when that was."""
    return sequences.highway_peak_load(sequences.highway_trips(_s(spark, d), _cells(spark, d)))


def companion_phones(spark: SparkSession, d: str) -> DataFrame:
    return companions.companion_phones(_s(spark, d))


def co_travel_groups(spark: SparkSession, d: str) -> DataFrame:
    """Connected groups of companion phones, labelled by their smallest phone."""
    pairs = companions.companion_phones(_s(spark, d))
    labels = graph.connected_components(pairs.select(F.col("phone_a").alias("src"), F.col("phone_b").alias("dst")))
    return graph.component_sizes(labels).select(
        F.col("node").alias("phone"), F.col("component").alias("group_id"), "size"
    )


def cell_transition_components(spark: SparkSession, d: str, min_phones: int = LINK_MIN_PHONES) -> DataFrame:
    """Regions of cells linked by transitions made by at least ``min_phones`` phones."""
    links = sequences.cell_transitions(_s(spark, d)).where(F.col("phones") >= min_phones)
    labels = graph.connected_components(links.select(F.col("from_cgi").alias("src"), F.col("to_cgi").alias("dst")))
    return graph.component_sizes(labels).select(F.col("node").alias("cgi"), "component", "size")


def cell_rank(spark: SparkSession, d: str, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Random-walk score of cells over the transition graph, weighted by moves."""
    t = sequences.cell_transitions(_s(spark, d))
    edges = t.select(F.col("from_cgi").alias("src"), F.col("to_cgi").alias("dst"), F.col("moves").alias("weight"))
    ranks = graph.pagerank(edges, damping=damping, tol=tol)
    return ranks.select(F.col("node").alias("cgi"), "score")


def residency_classifier(spark: SparkSession, d: str) -> DataFrame:
    return ml.residency_classifier(_s(spark, d), read_table(spark, d, "observations"), _cells(spark, d))


def cell_visitor_clusters(spark: SparkSession, d: str, k: int = 6) -> DataFrame:
    """Cells clustered by origin mix, non-resident share and daily profile."""
    return ml.cell_visitor_clusters(read_table(spark, d, "observations"), _s(spark, d), k=k)


# -- reference SQL (DuckDB, tables as views under their own names) ------------

#: Each phone's ordered sequence with the previous row.
_SEQUENCE_SQL = """
SELECT phone, cgi, "lastTime",
       lag(cgi) OVER (PARTITION BY phone ORDER BY "lastTime", cgi) AS prev_cgi,
       lag("lastTime") OVER (PARTITION BY phone ORDER BY "lastTime", cgi) AS prev_time
FROM (SELECT DISTINCT phone, cgi, "lastTime" FROM sightings
      WHERE phone IS NOT NULL AND cgi IS NOT NULL AND "lastTime" IS NOT NULL)
"""

PHONE_TRAJECTORY_SQL = f"""
SELECT phone, CAST(visit_no AS INTEGER) AS visit_no, min(cgi) AS cgi, min("lastTime") AS first_time,
       max("lastTime") AS last_time, count(*) AS sightings
FROM (SELECT *, sum(CASE WHEN prev_cgi IS NULL OR prev_cgi <> cgi THEN 1 ELSE 0 END)
                OVER (PARTITION BY phone ORDER BY "lastTime", cgi ROWS UNBOUNDED PRECEDING) AS visit_no
      FROM ({_SEQUENCE_SQL}))
GROUP BY phone, visit_no
"""

CELL_TRANSITIONS_SQL = f"""
SELECT prev_cgi AS from_cgi, cgi AS to_cgi, count(*) AS moves, count(DISTINCT phone) AS phones
FROM ({_SEQUENCE_SQL})
WHERE prev_cgi IS NOT NULL AND prev_cgi <> cgi AND "lastTime" - prev_time <= 1800000
GROUP BY 1, 2
"""

DWELL_PER_CELL_SQL = f"""
SELECT cgi, count(*) AS visits, CAST(sum(dwell) AS BIGINT) AS total_dwell_ms, max(dwell) AS max_dwell_ms,
       max(dwell) FILTER (WHERE r = (n + 1) // 2) AS median_dwell_ms
FROM (SELECT cgi, dwell, row_number() OVER (PARTITION BY cgi ORDER BY dwell) AS r,
             count(*) OVER (PARTITION BY cgi) AS n
      FROM (SELECT cgi, last_time - first_time AS dwell FROM ({PHONE_TRAJECTORY_SQL})))
GROUP BY cgi
"""

SEGMENT_TRAVEL_TIMES_SQL = f"""
SELECT road_code, from_cgi, to_cgi, count(*) AS moves, min(gap) AS min_ms,
       max(gap) FILTER (WHERE r = (n + 1) // 2) AS median_ms, max(gap) AS max_ms
FROM (SELECT *, row_number() OVER (PARTITION BY road_code, from_cgi, to_cgi ORDER BY gap) AS r,
             count(*) OVER (PARTITION BY road_code, from_cgi, to_cgi) AS n
      FROM (SELECT a.road_code, q.prev_cgi AS from_cgi, q.cgi AS to_cgi, q."lastTime" - q.prev_time AS gap
            FROM ({_SEQUENCE_SQL}) q
            JOIN cell_sites a ON a.cgi = q.prev_cgi JOIN cell_sites b ON b.cgi = q.cgi
            WHERE q.prev_cgi IS NOT NULL AND q.prev_cgi <> q.cgi AND q."lastTime" - q.prev_time <= 7200000
              AND a.road_code IS NOT NULL AND a.road_code = b.road_code))
GROUP BY road_code, from_cgi, to_cgi
"""

HIGHWAY_SPEED_WINDOWS_SQL = f"""
WITH speeds AS (
  SELECT a.road_code, CASE WHEN b.km_marker > a.km_marker THEN 'up' ELSE 'down' END AS direction,
         q.prev_time - ((q.prev_time % 1200000) + 1200000) % 1200000 AS window_start,
         abs(b.km_marker - a.km_marker) / ((q."lastTime" - q.prev_time) / 3600000.0::DOUBLE) AS kmh
  FROM ({_SEQUENCE_SQL}) q
  JOIN cell_sites a ON a.cgi = q.prev_cgi JOIN cell_sites b ON b.cgi = q.cgi
  WHERE q.prev_cgi IS NOT NULL AND q.prev_cgi <> q.cgi AND q."lastTime" - q.prev_time BETWEEN 1 AND 7200000
    AND a.road_code IS NOT NULL AND a.road_code = b.road_code
    AND isfinite(a.km_marker) AND isfinite(b.km_marker) AND a.km_marker <> b.km_marker),
usual AS (SELECT road_code, direction, quantile_disc(kmh, 0.5) AS typical_kmh FROM speeds GROUP BY ALL)
SELECT road_code, direction, window_start, count(*) AS moves, quantile_disc(kmh, 0.5) AS speed_kmh, any_value(typical_kmh) AS typical_kmh
FROM speeds JOIN usual USING (road_code, direction) GROUP BY road_code, direction, window_start
"""

HIGHWAY_TRIPS_SQL = """
WITH rows AS (
  SELECT DISTINCT s.phone, c.road_code, s.cgi, s."lastTime"
  FROM sightings s JOIN cell_sites c ON s.cgi = c.cgi
  WHERE s.phone IS NOT NULL AND s."lastTime" IS NOT NULL AND c.road_code IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag("lastTime") OVER w IS NULL OR "lastTime" - lag("lastTime") OVER w > 1800000
                 THEN 1 ELSE 0 END AS new_trip
  FROM rows WINDOW w AS (PARTITION BY phone, road_code ORDER BY "lastTime", cgi)),
numbered AS (
  SELECT *, sum(new_trip) OVER (PARTITION BY phone, road_code ORDER BY "lastTime", cgi ROWS UNBOUNDED PRECEDING) AS trip
  FROM flagged),
trips AS (
  SELECT phone, road_code, min("lastTime") AS trip_start, max("lastTime") AS trip_end,
         arg_min(cgi, ("lastTime", cgi)) AS entry_cgi, arg_max(cgi, ("lastTime", cgi)) AS exit_cgi,
         count(*) AS sightings
  FROM numbered GROUP BY phone, road_code, trip)
SELECT t.phone, t.road_code, t.trip_start, t.trip_end, t.entry_cgi, t.exit_cgi, t.sightings,
       abs(x.km_marker - e.km_marker) AS km
FROM trips t JOIN cell_sites e ON e.cgi = t.entry_cgi JOIN cell_sites x ON x.cgi = t.exit_cgi
"""

ROAD_OD_MATRIX_SQL = f"""
SELECT road_code, entry_cgi, exit_cgi, count(*) AS trips, count(DISTINCT phone) AS phones
FROM ({HIGHWAY_TRIPS_SQL}) GROUP BY 1, 2, 3
"""

HIGHWAY_PEAK_LOAD_SQL = f"""
WITH trips AS ({HIGHWAY_TRIPS_SQL}),
parts AS (
  SELECT phone, road_code, trip_start, trip_end, unnest(generate_series(
    trip_start - ((trip_start % 86400000) + 86400000) % 86400000, trip_end, 86400000)) AS day_start FROM trips),
moments AS (SELECT DISTINCT road_code, day_start, greatest(trip_start, day_start) AS moment FROM parts),
loads AS (
  SELECT m.road_code, m.day_start, m.moment, count(DISTINCT t.phone) AS phones
  FROM moments m JOIN trips t ON t.road_code = m.road_code AND m.moment BETWEEN t.trip_start AND t.trip_end GROUP BY ALL)
SELECT road_code, day_start, max(phones) AS phones, arg_max(moment, (phones, -moment)) AS peak_time
FROM loads GROUP BY road_code, day_start
"""

COMPANION_PHONES_SQL = """
WITH s AS (SELECT DISTINCT cgi, phone, "lastTime" FROM sightings
           WHERE phone IS NOT NULL AND cgi IS NOT NULL AND "lastTime" IS NOT NULL)
SELECT a.phone AS phone_a, b.phone AS phone_b, count(DISTINCT a.cgi) AS cells
FROM s a JOIN s b ON a.cgi = b.cgi AND a.phone < b.phone AND abs(a."lastTime" - b."lastTime") <= 60000
GROUP BY 1, 2 HAVING count(DISTINCT a.cgi) >= 3
"""
