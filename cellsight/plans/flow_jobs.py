"""Counting jobs over the record store (``sightings``) and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellsight.operators import approx, flows, forecast, quality
from cellsight.session import fresh_dir
from cellsight.sources.tables import read_table

#: Roads whose active cells form the default highway watchlists.
DEFAULT_ROADS = ("G4", "S21")
#: The day to forecast unless another is given: 2024-03-10 00:00 UTC.
FORECAST_DAY_MS = 1_710_028_800_000


def _s(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "sightings")


def _cells(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "cell_sites")


def _lists(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "cell_watchlist")


def cell_20min_counts(spark: SparkSession, d: str) -> DataFrame:
    return flows.cell_window_counts(_s(spark, d))


def rolling_hour_counts(spark: SparkSession, d: str) -> DataFrame:
    return flows.sliding_window_counts(_s(spark, d))


def cell_daily_visitors(spark: SparkSession, d: str) -> DataFrame:
    return flows.cell_daily_visitors(_s(spark, d))


def road_20min_flow(spark: SparkSession, d: str) -> DataFrame:
    return flows.road_window_counts(_s(spark, d), _cells(spark, d))


def road_flow_forecast(spark: SparkSession, d: str, day_start_ms: int = FORECAST_DAY_MS) -> DataFrame:
    """Forecast the visitors of each highway in every window of a day from the days before it."""
    return forecast.road_flow_forecast(road_20min_flow(spark, d).drop("records"), _cells(spark, d), day_start_ms)


def watchlist_20min_flow(spark: SparkSession, d: str) -> DataFrame:
    return flows.watchlist_window_counts(_s(spark, d), _lists(spark, d))


def top_cells_by_visitors(spark: SparkSession, d: str, k: int = 20) -> DataFrame:
    return flows.top_cells_by_visitors(_s(spark, d), k)


def peak_window_per_cell(spark: SparkSession, d: str) -> DataFrame:
    return flows.peak_window_per_cell(_s(spark, d))


def records_per_phone(spark: SparkSession, d: str) -> DataFrame:
    return flows.records_per_phone(_s(spark, d))


def latest_cell_per_phone(spark: SparkSession, d: str) -> DataFrame:
    return flows.latest_cell_per_phone(_s(spark, d))


def phone_home_cell(spark: SparkSession, d: str) -> DataFrame:
    """Each phone's home cell, from its night-time sightings."""
    return flows.home_cells(_s(spark, d))


def silent_watch_cells(spark: SparkSession, d: str) -> DataFrame:
    return flows.silent_watch_cells(_s(spark, d), _lists(spark, d))


def approx_distinct_phones_per_cell(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_distinct_phones_per_cell(_s(spark, d))


def approx_road_window_phones(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_road_window_phones(_s(spark, d), _cells(spark, d))


def approx_heavy_phones(spark: SparkSession, d: str) -> DataFrame:
    return approx.heavy_phones(_s(spark, d))


def cell_catalog_checks(spark: SparkSession, d: str) -> DataFrame:
    """Catalogue problems per cell, also written to a quarantine table."""
    issues = quality.cell_catalog_checks(_cells(spark, d))
    path = fresh_dir(spark, "catalog-quarantine")
    issues.write.mode("append").parquet(path)
    return spark.read.schema("cgi string, issue string").parquet(path)


def watchlist_cleanup(spark: SparkSession, d: str) -> DataFrame:
    return quality.watchlist_cleanup(_lists(spark, d), _cells(spark, d))


def watchlist_from_roads(spark: SparkSession, d: str, roads=DEFAULT_ROADS) -> DataFrame:
    return quality.watchlist_from_roads(_cells(spark, d), roads)


def city_to_city_flow(spark: SparkSession, d: str) -> DataFrame:
    """People moving from city to city, from each day to the next."""
    return flows.city_to_city_flow(read_table(spark, d, "sightings"), read_table(spark, d, "cell_sites"))


def city_visitor_stays(spark: SparkSession, d: str) -> DataFrame:
    """How long non-resident visitors stay in each city, by where they come from."""
    return flows.city_visitor_stays(_s(spark, d), read_table(spark, d, "observations"), _cells(spark, d))


# -- reference SQL (DuckDB, tables as views under their own names) ------------

def _win(col: str, size: int) -> str:
    return f'({col} - ((({col} % {size}) + {size}) % {size}))'


CELL_20MIN_COUNTS_SQL = f"""
SELECT cgi, {_win('"lastTime"', 1200000)} AS window_start, count(*) AS records, count(DISTINCT phone) AS phones
FROM sightings WHERE cgi IS NOT NULL AND "lastTime" IS NOT NULL GROUP BY ALL
"""

ROLLING_HOUR_COUNTS_SQL = f"""
SELECT cgi, {_win('"lastTime"', 1200000)} - k * 1200000 AS window_start, count(*) AS records,
       count(DISTINCT phone) AS phones
FROM sightings, (VALUES (0), (1), (2)) AS ks(k)
WHERE cgi IS NOT NULL AND "lastTime" IS NOT NULL GROUP BY ALL
"""

CELL_DAILY_VISITORS_SQL = """
SELECT cgi, CAST(make_timestamp("lastTime" * 1000) AS DATE) AS day, count(*) AS records,
       count(DISTINCT phone) AS phones
FROM sightings WHERE cgi IS NOT NULL AND "lastTime" IS NOT NULL GROUP BY ALL
"""

ROAD_20MIN_FLOW_SQL = f"""
SELECT c.road_code, {_win('s."lastTime"', 1200000)} AS window_start, count(*) AS records,
       count(DISTINCT s.phone) AS phones
FROM sightings s JOIN cell_sites c ON s.cgi = c.cgi
WHERE c.road_code IS NOT NULL AND s."lastTime" IS NOT NULL GROUP BY ALL
"""

WATCHLIST_20MIN_FLOW_SQL = f"""
SELECT w.list_name, {_win('s."lastTime"', 1200000)} AS window_start, count(*) AS records,
       count(DISTINCT s.phone) AS phones
FROM sightings s JOIN (SELECT DISTINCT list_name, cgi FROM cell_watchlist WHERE cgi IS NOT NULL) w ON s.cgi = w.cgi
WHERE s."lastTime" IS NOT NULL GROUP BY ALL
"""

TOP_CELLS_BY_VISITORS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, cgi, phones FROM (
  SELECT cgi, phones, row_number() OVER (ORDER BY phones DESC, cgi) AS rank
  FROM (SELECT cgi, count(DISTINCT phone) AS phones FROM sightings WHERE cgi IS NOT NULL GROUP BY cgi))
WHERE rank <= 20
"""

PEAK_WINDOW_PER_CELL_SQL = f"""
SELECT cgi, window_start, phones FROM (
  SELECT *, row_number() OVER (PARTITION BY cgi ORDER BY phones DESC, window_start) AS r FROM ({CELL_20MIN_COUNTS_SQL}))
WHERE r = 1
"""

RECORDS_PER_PHONE_SQL = """
SELECT phone, count(*) AS records, count(DISTINCT cgi) AS cells, min("lastTime") AS first_time,
       max("lastTime") AS last_time
FROM sightings WHERE phone IS NOT NULL GROUP BY phone
"""

LATEST_CELL_PER_PHONE_SQL = """
SELECT phone, cgi, "lastTime" FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY "lastTime" DESC, cgi) AS r FROM sightings
  WHERE phone IS NOT NULL AND cgi IS NOT NULL AND "lastTime" IS NOT NULL)
WHERE r = 1
"""

SILENT_WATCH_CELLS_SQL = """
WITH watched AS (SELECT DISTINCT cgi FROM cell_watchlist WHERE cgi IS NOT NULL),
grid AS (SELECT cgi, w AS window_start FROM watched, range(1709510400000, 1710115200000, 1200000) t(w))
SELECT g.cgi, g.window_start FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM sightings s WHERE s.cgi = g.cgi
                  AND s."lastTime" >= g.window_start AND s."lastTime" < g.window_start + 1200000)
"""

CELL_CATALOG_CHECKS_SQL = """
SELECT cgi, 'no_position' AS issue FROM cell_sites WHERE lat IS NULL OR lon IS NULL
UNION ALL SELECT cgi, 'zero_position' FROM cell_sites WHERE lat = 0 AND lon = 0
UNION ALL SELECT cgi, 'id_mismatch' FROM cell_sites
  WHERE cgi <> CAST(enb_id AS VARCHAR) || '-' || CAST(sector AS VARCHAR)
UNION ALL SELECT cgi, 'unknown_status' FROM cell_sites
  WHERE status IS NULL OR lower(trim(status)) NOT IN ('active', 'retired', 'planned')
UNION ALL SELECT cgi, 'road_without_km' FROM cell_sites WHERE road_code IS NOT NULL AND km_marker IS NULL
"""

WATCHLIST_CLEANUP_SQL = """
SELECT e.list_name, e.cgi, e.entries, e.first_added,
       EXISTS (SELECT 1 FROM cell_sites c WHERE c.cgi = e.cgi) AS in_catalog
FROM (SELECT lower(trim(list_name)) AS list_name, trim(cgi, ' ' || chr(9)) AS cgi,
             count(*) AS entries, min(added_at) AS first_added
      FROM cell_watchlist WHERE cgi IS NOT NULL GROUP BY 1, 2) e
"""

WATCHLIST_FROM_ROADS_SQL = """
SELECT lower(road_code) || '-corridor' AS list_name, cgi, km_marker FROM cell_sites
WHERE road_code IN ('G4', 'S21') AND lower(trim(status)) = 'active'
"""

PHONE_HOME_CELL_SQL = """
SELECT phone, cgi, night_sightings, nights FROM (
  SELECT phone, cgi, count(*) AS night_sightings,
         count(DISTINCT floor(("lastTime" + 2 * 3600000) / 86400000)) AS nights,
         row_number() OVER (PARTITION BY phone ORDER BY count(*) DESC, cgi) AS r
  FROM sightings
  WHERE phone IS NOT NULL AND cgi IS NOT NULL AND "lastTime" IS NOT NULL
    AND ((("lastTime" % 86400000) + 86400000) % 86400000 >= 22 * 3600000
         OR (("lastTime" % 86400000) + 86400000) % 86400000 < 6 * 3600000)
  GROUP BY phone, cgi)
WHERE r = 1
"""

#: City of each phone's latest sighting on a day, paired with that of the next day.
CITY_TO_CITY_FLOW_SQL = """
WITH days AS (
  SELECT phone, floor("lastTime" / 86400000)::BIGINT AS day, city,
         row_number() OVER (PARTITION BY phone, floor("lastTime" / 86400000) ORDER BY "lastTime" DESC, s.cgi) AS r
  FROM sightings s JOIN cell_sites c ON s.cgi = c.cgi
  WHERE phone IS NOT NULL AND "lastTime" IS NOT NULL AND city IS NOT NULL)
SELECT a.day * 86400000 AS day_start, a.city AS from_city, b.city AS to_city, count(*) AS phones
FROM days a JOIN days b ON a.phone = b.phone AND b.day = a.day + 1 AND a.r = 1 AND b.r = 1
GROUP BY ALL
"""

CITY_VISITOR_STAYS_SQL = """
WITH visitors AS (
  SELECT DISTINCT o.phone, c.city, o.origin_type, o.origin_name FROM observations o JOIN cell_sites c ON c.cgi = o.cgi
  WHERE o.is_resident = false AND o.phone IS NOT NULL AND c.city IS NOT NULL),
days AS (
  SELECT DISTINCT s.phone, c.city, CAST(make_timestamp(s."lastTime" * 1000) AS DATE) AS day
  FROM sightings s JOIN cell_sites c ON c.cgi = s.cgi
  WHERE s.phone IS NOT NULL AND s."lastTime" IS NOT NULL AND c.city IS NOT NULL),
starts AS (
  SELECT a.* FROM days a ANTI JOIN days b ON a.phone = b.phone AND a.city = b.city AND a.day = b.day + 1),
lasts AS (
  SELECT a.* FROM days a ANTI JOIN days b ON a.phone = b.phone AND a.city = b.city AND a.day = b.day - 1),
stays AS (
  SELECT s.phone, s.city, s.day, min(l.day) - s.day AS nights
  FROM starts s JOIN lasts l ON s.phone = l.phone AND s.city = l.city AND l.day >= s.day GROUP BY s.phone, s.city, s.day)
SELECT city, origin_type, origin_name, CAST(nights AS INTEGER) AS nights, count(*) AS stays, count(DISTINCT phone) AS phones
FROM stays JOIN visitors USING (phone, city) GROUP BY ALL
"""
