"""The record store: Parquet partitioned by cell, read with a fixed schema.

Files hold ``lastTime`` and ``phone``; the cell is the directory name
(``cgi=518207-2``). Reads always declare the schema, so a cell such as
``007`` or a date-like cell id stays text, and an empty or missing store
reads as no rows instead of failing. A record whose cell was the empty
string is stored in Spark's default partition and reads back with a null
``cgi``.

A file takes time however few rows it has, so commits that touch many cells
may write files that hold many cells each, sorted by cell (see
:func:`write_shared`). Compaction gives every cell a folder again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.schemas import RECORD_COLUMNS, RECORD_SCHEMA, STORE_READ_SCHEMA
from cellsight.session import few_listing_tasks
from cellsight.sources import commits, fs

#: Parquet settings for looking up a phone across all cells: row groups that lack it are skipped by their Bloom filter,
#: or by their dictionary where they have one. A filter gets the least size that its phones need, from 64 bytes to 1 MB:
#: with fewer sizes to choose from, a cell with few records takes up 64 KB.
PHONE_INDEX = {
    "parquet.bloom.filter.enabled#phone": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#phone": "15",
}
#: Bytes that a record takes in a compressed file, for planning file counts; measured files stay below it.
STORED_ROW_BYTES = 16


def _scans(spark: SparkSession, path: str, version: commits.Version | None) -> list[DataFrame]:
    """The folders that hold a version's records; all loads are one scan, however many there are."""

    def scan(paths: list[str], base: str | None = None) -> DataFrame:
        reader = spark.read.schema(STORE_READ_SCHEMA)
        with few_listing_tasks(spark):
            return (reader.option("basePath", base) if base else reader).parquet(*paths)

    version = version or commits.current(spark, path)
    parts = [scan([p]) for p in [*[path] * version.own, *version.adopted] if fs.has_data_files(spark, p)]
    base = f"{path}/{commits.LOADS}"
    by_cell = [f"{base}/{load}" for load in version.loads if load.startswith(commits.BY_CELL)]
    shared = [f"{base}/{load}" for load in version.loads if not load.startswith(commits.BY_CELL)]
    return [*parts, *([scan(by_cell, base)] if by_cell else []), *([scan(shared)] if shared else [])]


def read_store(spark: SparkSession, path: str, version: commits.Version | None = None) -> DataFrame:
    """All records of a store as ``cgi, lastTime, phone``, now or in an earlier version.

    These are the records in the folder itself (cell-partitioned or flat) and
    those of its committed loads, if it has any.
    """
    parts = [scan.select(*RECORD_COLUMNS) for scan in _scans(spark, path, version)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RECORD_SCHEMA)


def cell_files(spark: SparkSession, path: str, version: commits.Version | None = None) -> DataFrame:
    """For each cell of a store: ``records``, and number (``files``) and total size (``bytes``) of the files that hold them.

    ``own_bytes`` is the cell's share of these files, by rows. Only file
    names and sizes are read, no column.
    """
    columns = ["cgi", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")]
    parts = [scan.select(*columns) for scan in _scans(spark, path, version)]
    if not parts:
        return spark.createDataFrame([], "cgi string, records long, files long, bytes long, own_bytes double")
    per_cell = reduce(DataFrame.unionByName, parts).groupBy("cgi", "file", "size").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_cell.groupBy("file").agg(F.sum("n").alias("all"))
    return per_cell.join(per_file, "file").groupBy("cgi").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.sum(F.col("size") * F.col("n") / F.col("all")).alias("own_bytes"),
    )


def planned_files(cells: DataFrame, file_bytes: int) -> DataFrame:
    """How many files of about ``file_bytes`` each cell needs, from :func:`cell_files`: ``cgi``, ``files``.

    A file takes some bytes besides its rows; the store's smallest file shows
    how many at most. They count once, not for each file there is now.
    """
    least = cells.agg(F.min(F.col("own_bytes") / F.col("files")).alias("least"))
    rows = F.greatest(F.lit(0), F.col("own_bytes") - F.col("files") * F.col("least")) + F.col("least")
    return cells.join(F.broadcast(least)).select("cgi", F.greatest(F.lit(1), F.floor(rows / file_bytes)).cast("int").alias("files"))


def read_flat(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat record folder (no partition directories) with the record schema."""
    if not fs.has_data_files(spark, path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


@contextmanager
def _small_partitions_apart(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution doesn't join small shuffle partitions meanwhile; it still splits large ones."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_store(
    records: DataFrame, path: str, mode: str = "append", file_bytes: int | None = None, files: DataFrame | None = None
) -> None:
    """Write records partitioned by cell.

    Rows are rebalanced by cell first, so each cell gets few files per write
    instead of one per input task; adaptive execution splits a hot cell's
    partition into several files rather than funnelling it through one task.
    Small partitions stay apart: a write takes as long as its files are many,
    so all cores take part even if there are few bytes.

    With ``file_bytes``, each cell gets exactly the files that its rows need
    at that size: cells are counted first, and a cell's rows are dealt over
    that many buckets. ``files`` (``cgi``, ``files``) gives the numbers
    instead, if they have been planned from measured sizes.
    """
    rows = records.select(*RECORD_COLUMNS)
    spark = rows.sparkSession
    tasks = max(1, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if file_bytes or files is not None:
        if files is None:
            needed = F.ceil(F.count(F.lit(1)) * STORED_ROW_BYTES / F.lit(file_bytes)).cast("int")
            files = rows.groupBy("cgi").agg(needed.alias("files"))
        cells = files.select(F.col("cgi").alias("cell"), "files")
        bucket = F.pmod(F.xxhash64("phone", "lastTime"), F.col("files")).cast("int")
        dealt = rows.join(cells, F.col("cgi").eqNullSafe(F.col("cell"))).withColumn("bucket", bucket)
        rows = dealt.repartition(tasks, "cgi", "bucket").select(*RECORD_COLUMNS)
    else:
        rows = rows.hint("rebalance", tasks, "cgi")
    with _small_partitions_apart(spark):
        rows.write.partitionBy("cgi").mode(mode).options(**PHONE_INDEX).parquet(path)


def write_shared(records: DataFrame, path: str) -> None:
    """Write records to a new folder in few files, however many cells there are.

    All rows of a cell lie together, so a reader of some cells skips the
    pages of all others by their bounds.
    """
    rows = records.select(cgi_as_stored().alias("cgi"), "lastTime", "phone").hint("rebalance", "cgi")
    rows.sortWithinPartitions("cgi").write.options(**PHONE_INDEX).parquet(path)


def append_flat(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append a query result to a flat Parquet dataset."""
    records.write.mode(mode).parquet(path)


def cgi_as_stored(col: str = "cgi"):
    """The cell as it reads back from the store: the empty string becomes null."""
    return F.when(F.col(col) != "", F.col(col))
