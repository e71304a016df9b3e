"""Extract jobs: watched cells, one phone, time windows, and their outputs.

The extract joins the record store to a watchlist and appends the matches
to a separate flat Parquet dataset. Outputs are brought to the client as
text lines without collecting the result at once, or written as text files
by the cluster through Spark's committed file writer, so a retried task
never leaves a duplicate file behind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from cellsight.operators import records as rec
from cellsight.plans import ingest as ingest_plan
from cellsight.plans.signal_jobs import INGESTED_RECORDS_SQL
from cellsight.schemas import RECORD_COLUMNS
from cellsight.session import fresh_dir
from cellsight.sources import fs
from cellsight.sources.store import append_flat, read_flat, read_store
from cellsight.sources.tables import read_table, register_views, table_path

#: The watchlist used by the extract queries unless another is named.
DEFAULT_LIST = "g4-corridor"
#: One phone and one range of the one-phone query: 2024-03-06 to 2024-03-08 UTC.
DEFAULT_PHONE = "10900000001"
PHONE_RANGE_MS = (1_709_683_200_000, 1_709_856_000_000)
#: Window of the watched-cells query: 2024-03-06 00:00 to 06:00 UTC.
CELL_WINDOW_MS = (1_709_683_200_000, 1_709_704_800_000)
#: Threshold of the text export: 2024-03-08 00:00 UTC.
EXPORT_THRESHOLD_MS = 1_709_856_000_000


def extract(
    spark: SparkSession,
    store_path: str,
    cells: DataFrame | Sequence[str],
    output_path: str,
    semi: bool = False,
    mode: str = "append",
) -> DataFrame:
    """Append the store's records in the watched cells to ``output_path``.

    Returns the matches just computed (the same plan the write ran).
    """
    matches = rec.watchlist_join(read_store(spark, store_path), cells, semi=semi)
    append_flat(matches, output_path, mode)
    return matches


def _watchlist(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    return rec.watchlist_cells(read_table(spark, tables_dir, "cell_watchlist"), list_name)


def watchlist_extract(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Records of the listed cells (inner-join semantics), appended to a fresh dataset and read back."""
    out = fresh_dir(spark, "extract")
    extract(spark, table_path(tables_dir, "sightings"), _watchlist(spark, tables_dir, list_name), out)
    return read_flat(spark, out)


#: For each watched cell: its records, the phones seen there and the latest time.
WATCHED_CELL_ACTIVITY_STATEMENT = """
SELECT w.cgi, count(r.cgi) AS records, count(DISTINCT r.phone) AS phones, max(r.lastTime) AS last_seen
FROM (SELECT DISTINCT cgi FROM highway_cgis WHERE cgi IS NOT NULL) w LEFT JOIN record r ON r.cgi = w.cgi
GROUP BY w.cgi
"""


def query_records(records: DataFrame, watched: DataFrame, statement: str = WATCHED_CELL_ACTIVITY_STATEMENT, **parameters) -> DataFrame:
    """Answer a SQL query over the session's views ``record`` and ``highway_cgis``, which are registered for it.

    ``:name`` in the statement stands for the parameter of that name.
    """
    register_views({"record": records.select(*RECORD_COLUMNS), "highway_cgis": watched.select("cgi")})
    return records.sparkSession.sql(statement, args=parameters)


def watched_cell_activity_sql(spark: SparkSession, tables_dir: str, statement: str = WATCHED_CELL_ACTIVITY_STATEMENT) -> DataFrame:
    """Query the record store and the cells of all watchlists by name."""
    return query_records(read_store(spark, table_path(tables_dir, "sightings")), read_table(spark, tables_dir, "cell_watchlist"), statement)


def watchlist_semi_extract(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Like the extract, but a record appears once however often its cell is listed."""
    out = fresh_dir(spark, "semi-extract")
    extract(spark, table_path(tables_dir, "sightings"), _watchlist(spark, tables_dir, list_name), out, semi=True)
    return read_flat(spark, out)


def ingest_then_extract(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST, zone: str = "UTC") -> DataFrame:
    """Ingest the raw log into a fresh store, then extract the watched cells from it."""
    store = fresh_dir(spark, "store")
    out = fresh_dir(spark, "extract")
    ingest_plan.ingest(read_table(spark, tables_dir, "signal_log"), store, zone)
    extract(spark, store, _watchlist(spark, tables_dir, list_name), out)
    return read_flat(spark, out)


def extract_append_roundtrip(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Append the extract twice to one flat folder and read the folder back."""
    out = fresh_dir(spark, "extract-twice")
    sightings = table_path(tables_dir, "sightings")
    cells = _watchlist(spark, tables_dir, list_name)
    extract(spark, sightings, cells, out)
    extract(spark, sightings, cells, out)
    return read_flat(spark, out)


def fetch_lines(records: DataFrame) -> Iterator[str]:
    """Stream ``phone, lastTime`` lines to the client one partition at a time.

    Lines are formatted on the executors; the client holds at most one
    partition's lines at once (``toLocalIterator``), never the whole result.
    """
    for row in rec.format_output_lines(records).toLocalIterator(prefetchPartitions=True):
        yield row.value


def formatted_fetch(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Bring the extract to the client as ``phone, lastTime`` lines; it keeps them in one file, which is returned."""
    matches = rec.watchlist_join(read_table(spark, tables_dir, "sightings"), _watchlist(spark, tables_dir, list_name))
    received = f"{fresh_dir(spark, 'fetched')}/lines.txt"
    fs.write_lines(spark, received, fetch_lines(matches))
    return spark.read.text(received)


def export_text(records: DataFrame, out_dir: str, mode: str = "append") -> None:
    """Write ``phone, lastTime`` lines as UTF-8 text files, one line per row.

    Spark's file commit protocol publishes a task's file only when the task
    commits, so a retried or speculative task leaves no duplicate output.
    """
    rec.format_output_lines(records).write.mode(mode).text(out_dir)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    if not fs.has_data_files(spark, path):
        return spark.createDataFrame([], "value string")
    return spark.read.text(path)


def time_threshold_export(spark: SparkSession, tables_dir: str, threshold_ms: int = EXPORT_THRESHOLD_MS) -> DataFrame:
    """Export records after ``threshold_ms`` as text lines and read the folder back."""
    out = fresh_dir(spark, "export")
    export_text(rec.after_threshold(read_table(spark, tables_dir, "sightings"), threshold_ms), out)
    return read_text_lines(spark, out)


def phone_records(
    spark: SparkSession, tables_dir: str, phone: str = DEFAULT_PHONE, range_ms: tuple[int, int] = PHONE_RANGE_MS
) -> DataFrame:
    """One phone's sightings in ``[start, end)``; both filters reach the Parquet scan."""
    sightings = read_store(spark, table_path(tables_dir, "sightings"))
    return rec.time_range_filter(rec.phone_filter(sightings, phone), *range_ms)


def cell_time_window_query(
    spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST, window_ms: tuple[int, int] = CELL_WINDOW_MS
) -> DataFrame:
    """Watched cells' sightings in a time window; a record appears once per match."""
    sightings = rec.time_range_filter(read_store(spark, table_path(tables_dir, "sightings")), *window_ms)
    return rec.watchlist_join(sightings, _watchlist(spark, tables_dir, list_name), semi=True)


# -- reference SQL (DuckDB, tables as views under their own names) ------------

#: Inner join of the store with list g4-corridor: one row per (record, entry) pair.
WATCHLIST_EXTRACT_SQL = """
SELECT s.cgi, s."lastTime", s.phone
FROM sightings s JOIN cell_watchlist w ON s.cgi = w.cgi
WHERE w.list_name = 'g4-corridor'
"""

WATCHLIST_SEMI_EXTRACT_SQL = """
SELECT s.cgi, s."lastTime", s.phone FROM sightings s
WHERE s.cgi IN (SELECT cgi FROM cell_watchlist WHERE list_name = 'g4-corridor' AND cgi IS NOT NULL)
"""

EXTRACT_APPENDED_TWICE_SQL = f"""
SELECT * FROM ({WATCHLIST_EXTRACT_SQL}) UNION ALL SELECT * FROM ({WATCHLIST_EXTRACT_SQL})
"""

FORMATTED_EXTRACT_LINES_SQL = f"""
SELECT coalesce(phone, 'null') || ', ' || coalesce(CAST("lastTime" AS VARCHAR), 'null') AS value
FROM ({WATCHLIST_EXTRACT_SQL})
"""

THRESHOLD_EXPORT_LINES_SQL = """
SELECT coalesce(phone, 'null') || ', ' || CAST("lastTime" AS VARCHAR) AS value
FROM sightings WHERE "lastTime" > 1709856000000
"""

PHONE_RANGE_RECORDS_SQL = """
SELECT cgi, "lastTime", phone FROM sightings
WHERE phone = '10900000001' AND "lastTime" >= 1709683200000 AND "lastTime" < 1709856000000
"""

WATCHED_CELLS_WINDOW_SQL = """
SELECT cgi, "lastTime", phone FROM sightings
WHERE "lastTime" >= 1709683200000 AND "lastTime" < 1709704800000
  AND cgi IN (SELECT cgi FROM cell_watchlist WHERE list_name = 'g4-corridor' AND cgi IS NOT NULL)
"""

def _ingest_then_extract_sql() -> str:
    return f"""
SELECT r.cgi, r."lastTime", r.phone
FROM ({INGESTED_RECORDS_SQL}) r JOIN cell_watchlist w ON r.cgi = w.cgi
WHERE w.list_name = 'g4-corridor'
"""


#: Ingested raw log joined with list g4-corridor (inner-join semantics).
INGEST_THEN_EXTRACT_SQL = _ingest_then_extract_sql()

#: Activity of each watched cell by subqueries; cells without records have no latest time.
WATCHED_CELL_ACTIVITY_SQL = """
SELECT cgi, (SELECT count(*) FROM sightings s WHERE s.cgi = w.cgi) AS records,
       (SELECT count(DISTINCT phone) FROM sightings s WHERE s.cgi = w.cgi) AS phones,
       (SELECT max("lastTime") FROM sightings s WHERE s.cgi = w.cgi) AS last_seen
FROM (SELECT DISTINCT cgi FROM cell_watchlist WHERE cgi IS NOT NULL) w
"""
