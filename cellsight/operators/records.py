"""Filters and watchlist joins over records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.functions.formatting import output_line
from cellsight.schemas import RECORD_COLUMNS


def phone_filter(records: DataFrame, phone: str) -> DataFrame:
    """Exact, untrimmed phone match; a null phone never matches."""
    return records.where(F.col("phone") == F.lit(phone))


def time_range_filter(records: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Records with ``start_ms <= lastTime < end_ms`` (pushed to the Parquet scan)."""
    return records.where((F.col("lastTime") >= F.lit(start_ms)) & (F.col("lastTime") < F.lit(end_ms)))


def after_threshold(records: DataFrame, threshold_ms: int) -> DataFrame:
    """Records strictly after ``threshold_ms``; null times are dropped."""
    return records.where(F.col("lastTime") > F.lit(threshold_ms))


def watchlist_cells(watchlists: DataFrame, list_name: str) -> DataFrame:
    """Cells of one named list, exactly as written (case-sensitive list name).

    Repeated entries are kept: the extract has inner-join semantics, so a
    cell listed twice yields its records twice.
    """
    return watchlists.where(F.col("list_name") == F.lit(list_name)).select("cgi")


def cells_frame(spark: SparkSession, cells: Sequence[str]) -> DataFrame:
    """Turn a caller's list of cells into a one-column relation."""
    return spark.createDataFrame([(c,) for c in cells], "cgi string")


def watchlist_join(records: DataFrame, watchlist: DataFrame | Sequence[str], semi: bool = False) -> DataFrame:
    """Records whose cell is on the watchlist, with the record's columns only.

    Inner-join semantics by default: one row per matching (record, entry)
    pair. With ``semi=True`` a record appears once however often its cell is
    listed. Nulls never match.

    A Python list is turned into an ``isin`` filter as well, which Spark
    applies as a partition filter, so only the watched cells' directories of
    a cell-partitioned store are read. A DataFrame watchlist is left to the
    planner: its size is measured against the broadcast threshold, and when
    it carries a filter of its own dynamic partition pruning skips the
    unwatched cell directories.
    """
    how = "left_semi" if semi else "inner"
    if isinstance(watchlist, DataFrame):
        right = watchlist.select("cgi").where(F.col("cgi").isNotNull())
        left = records
    else:
        cells = [c for c in watchlist if c is not None]
        spark = records.sparkSession
        left = records.where(F.col("cgi").isin(cells)) if cells else records.where(F.lit(False))
        right = F.broadcast(cells_frame(spark, cells))
    joined = left.alias("r").join(right.alias("w"), F.col("r.cgi") == F.col("w.cgi"), how)
    return joined.select(*[F.col(f"r.{c}") for c in RECORD_COLUMNS])


def format_output_lines(records: DataFrame) -> DataFrame:
    """``phone, lastTime`` text lines, projected before formatting."""
    return records.select(output_line(F.col("phone"), F.col("lastTime")).alias("value"))


#: The watchlist join written in SQL over two registered relations.
WATCHLIST_JOIN_STATEMENT = "SELECT r.cgi, r.lastTime, r.phone FROM {records} r JOIN {cells} w ON r.cgi = w.cgi"
#: Records strictly after a time threshold, with the threshold as a named parameter.
AFTER_THRESHOLD_STATEMENT = "SELECT cgi, lastTime, phone FROM {records} WHERE lastTime > :threshold"


def sql_watchlist_join(records: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The inner watchlist join as a SQL statement; Spark registers both inputs as views."""
    return records.sparkSession.sql(WATCHLIST_JOIN_STATEMENT, records=records, cells=watchlist.select("cgi"))


def sql_after_threshold(records: DataFrame, threshold_ms: int) -> DataFrame:
    """The time-threshold filter as a parameterized SQL statement (no string splicing of values)."""
    return records.sparkSession.sql(AFTER_THRESHOLD_STATEMENT, args={"threshold": threshold_ms}, records=records)
