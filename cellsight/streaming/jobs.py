"""Streaming jobs: continuous ingest, extracts, dedup and live counters.

Every job reads raw text files from a landing folder with Structured
Streaming (new files only, a fixed one-column text schema, the file name
from the file metadata), parses them with the same built-in expressions as
the batch ingest, and keeps its progress in a checkpoint folder, so a
restart resumes where the last committed micro-batch ended.

Outputs are exactly-once in one of two ways:

* the Parquet file sink, whose commit log lists only files of committed
  batches (readers of the folder never see a half-written batch);
* ``foreachBatch`` writes that note the batch they hold or replace their own
  earlier output, so a batch replayed after a crash changes nothing.

Stateful steps (dedup, running aggregates) keep their state in the state
store (RocksDB when configured on the session), which lives in the
checkpoint and spills to disk rather than holding keys in memory.

Jobs run with ``trigger(availableNow=True)``: they consume everything that
has landed, in bounded micro-batches, then stop. Scheduled repeatedly (or
with a processing-time trigger) they keep the outputs current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from cellsight.functions.parsing import kept_records, kept_rows, parse_lines, rejected_rows
from cellsight.functions.timewin import HALF_HOUR_MS, HOUR_MS, TWENTY_MINUTES_MS, window_start
from cellsight.operators import sequences
from cellsight.operators.approx import distinct_estimate
from cellsight.operators.lines import file_window_start
from cellsight.operators.records import watchlist_join
from cellsight.plans import versioned
from cellsight.schemas import BAD_TIME, KEPT, RECORD_COLUMNS, TOO_FEW_FIELDS
from cellsight.session import few_listing_tasks, few_shuffle_partitions
from cellsight.sources import fs
from cellsight.sources.store import read_flat, read_store
from cellsight.sources.upserts import read_upserted, upsert_stream_batch

#: The stretch of time that a raw file covers.
FILE_WINDOW_MS = 600_000
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and writes its outputs."""

    landing: str
    checkpoint: str
    output: str


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (disk-backed) unless a provider is already chosen.

    A batch saves its changes only, unless the session says otherwise; whole
    snapshots are saved in the background from time to time.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(ROCKSDB_CHANGELOG, None) is None:
        spark.conf.set(ROCKSDB_CHANGELOG, "true")


def raw_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 100) -> DataFrame:
    """New files of ``landing`` as ``file_name, value`` lines, a bounded number of files per batch."""
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing)
        .select(F.col("_metadata.file_name").alias("file_name"), "value")
    )


def parsed_stream(spark: SparkSession, landing: str, zone: str = "UTC", max_files_per_trigger: int = 100) -> DataFrame:
    return parse_lines(raw_line_stream(spark, landing, max_files_per_trigger), zone)


def _run(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Consume what has landed. A started query keeps the settings that the session has then."""
    with few_listing_tasks(spark), few_shuffle_partitions(spark):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_folder_writer(path: str, partition_by: list[str] | None = None):
    """foreachBatch function: write the batch into ``path/batch=<id>``, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch={batch_id:012d}")

    return write


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not fs.has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[c.split()[0] for c in schema.split(",")])


# -- continuous ingest --------------------------------------------------------

def incremental_ingest(spark: SparkSession, paths: StreamPaths, quarantine: str, zone: str = "UTC",
                       max_files_per_trigger: int = 100) -> None:
    """Append newly landed files to the cell-partitioned store; rejects go to quarantine.

    Each file is read and parsed once. A micro-batch becomes one commit of
    the store that also notes the batch, so a batch replayed after a stop adds
    nothing; its rejected lines replace those of the stopped try. The store
    may hold records of batch loads as well, and can get more at any time.

    Records can be read as soon as their batch is committed. They move into
    folders by cell once, when everything that has landed is in the store, as
    each batch would else write a file for almost every cell.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, zone).persist(StorageLevel.MEMORY_AND_DISK)
        _batch_folder_writer(quarantine)(rejected_rows(parsed, ["file_name", "value"]), batch_id)
        versioned.commit_stream_batch(spark, paths.output, kept_records(parsed), paths.checkpoint, batch_id)
        parsed.unpersist()

    lines = raw_line_stream(spark, paths.landing, max_files_per_trigger)
    _run(spark, lines.writeStream.option("checkpointLocation", f"{paths.checkpoint}/records").foreachBatch(store))
    versioned.settle_streamed(spark, paths.output)


def read_ingested(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, store)


# -- watched cells --------------------------------------------------------------

def watchlist_extract_stream(spark: SparkSession, paths: StreamPaths, watchlist: DataFrame, zone: str = "UTC",
                             max_files_per_trigger: int = 100) -> None:
    """Append records of watched cells (inner-join semantics) to a Parquet sink, exactly once.

    The watchlist is static; the stream-static join probes it per batch.
    An empty cell reads back as null from the store, so it is nulled here
    too before matching.
    """
    parsed = parsed_stream(spark, paths.landing, zone, max_files_per_trigger)
    records = kept_records(parsed).select(
        F.when(F.col("cgi") != "", F.col("cgi")).alias("cgi"), "lastTime", "phone"
    )
    matches = watchlist_join(records, watchlist)
    _run(
        spark,
        matches.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )


def read_flat_output(spark: SparkSession, path: str) -> DataFrame:
    return read_flat(spark, path)


def read_window_counts_output(spark: SparkSession, path: str) -> DataFrame:
    """Closed-window counts written by :func:`late_drop_counts_stream`."""
    return _read_batches(spark, path, "cgi string, window_start bigint, records bigint, phones_estimate bigint")


# -- dedup ----------------------------------------------------------------------

def dedup_lines_stream(spark: SparkSession, paths: StreamPaths, zone: str = "UTC", max_files_per_trigger: int = 100) -> None:
    """Emit each distinct kept line once; seen lines are remembered in checkpointed state."""
    use_rocksdb_state(spark)
    parsed = parsed_stream(spark, paths.landing, zone, max_files_per_trigger)
    kept = kept_rows(parsed, ["value", *RECORD_COLUMNS])
    first_seen = kept.dropDuplicates(["value"]).select(*RECORD_COLUMNS)
    _run(
        spark,
        first_seen.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )


# -- running counters -----------------------------------------------------------

WINDOW_COUNT_KEYS = ["cgi", "window_start", "phone"]


def _latest_count() -> list[Column]:
    """Running counts only grow."""
    return [F.max("n").alias("n")]


def cell_window_counts_stream(spark: SparkSession, paths: StreamPaths, zone: str = "UTC",
                              size_ms: int = TWENTY_MINUTES_MS, max_files_per_trigger: int = 100) -> None:
    """Keep per (cell, window, phone) running counts in state and their latest values in a result table.

    Late lines are counted in their own window however late they are, so
    there is no watermark; state is keyed by (cell, window, phone) in the
    state store. A batch adds only the counts that it changes to the table.
    """
    use_rocksdb_state(spark)
    parsed = parsed_stream(spark, paths.landing, zone, max_files_per_trigger)
    rows = kept_records(parsed).where(F.col("cgi") != "").select(
        "cgi", window_start(F.col("lastTime"), size_ms).alias("window_start"), "phone"
    )
    counts = rows.groupBy("cgi", "window_start", "phone").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert_stream_batch(spark, paths.output, batch, WINDOW_COUNT_KEYS, _latest_count, paths.checkpoint, batch_id)

    _run(spark, counts.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(publish))


def read_cell_window_counts(spark: SparkSession, path: str) -> DataFrame:
    """Records and distinct phones per cell and window, from the result table."""
    schema = T.StructType.fromDDL("cgi string, window_start bigint, phone string, n bigint")
    return read_upserted(spark, path, schema, WINDOW_COUNT_KEYS, _latest_count).groupBy("cgi", "window_start").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("phones")
    )


def reject_monitor_stream(spark: SparkSession, paths: StreamPaths, zone: str = "UTC", max_files_per_trigger: int = 100) -> None:
    """Line counts per outcome that grow with every batch.

    Each batch adds its own counts, which are summed up when they are read.
    So there is no state to save, and a replayed batch replaces its counts.
    """
    write = _batch_folder_writer(paths.output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        outcome = F.coalesce(F.col("reason"), F.lit(KEPT)).alias("outcome")
        write(parse_lines(batch, zone).groupBy(outcome).agg(F.count(F.lit(1)).alias("lines")), batch_id)

    lines = raw_line_stream(spark, paths.landing, max_files_per_trigger)
    _run(spark, lines.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(publish))


def read_reject_monitor(spark: SparkSession, path: str) -> DataFrame:
    counts = _read_batches(spark, path, "outcome string, lines bigint")
    outcomes = spark.createDataFrame([(KEPT,), (TOO_FEW_FIELDS,), (BAD_TIME,)], "outcome string")
    totals = counts.groupBy("outcome").agg(F.sum("lines").alias("lines"))
    return outcomes.join(totals, "outcome", "left").select("outcome", F.coalesce("lines", F.lit(0)).alias("lines"))


def _latest_sighting() -> list[Column]:
    """The cell of the latest time, the smallest one if there are several."""
    return [F.min_by("cgi", F.struct(-F.col("lastTime"), "cgi")).alias("cgi"), F.max("lastTime").alias("lastTime")]


def latest_cell_stream(spark: SparkSession, paths: StreamPaths, zone: str = "UTC", max_files_per_trigger: int = 100) -> None:
    """Each phone's latest (time, smallest cell) kept in state and upserted per batch.

    The state holds the best row so far; a late line can only win if it is
    later, so it never replaces a later sighting. A batch adds only the phones
    that it changes to the result table.
    """
    use_rocksdb_state(spark)
    parsed = parsed_stream(spark, paths.landing, zone, max_files_per_trigger)
    rows = kept_records(parsed).where(F.col("cgi") != "")
    best = rows.groupBy("phone").agg(F.min(F.struct((-F.col("lastTime")).alias("neg_time"), F.col("cgi"))).alias("best"))
    flat = best.select("phone", F.col("best.cgi").alias("cgi"), (-F.col("best.neg_time")).alias("lastTime"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert_stream_batch(spark, paths.output, batch, ["phone"], _latest_sighting, paths.checkpoint, batch_id)

    _run(spark, flat.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(publish))


def read_latest_cell(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType.fromDDL("phone string, cgi string, lastTime bigint")
    return read_upserted(spark, path, schema, ["phone"], _latest_sighting)


def session_rows_stream(spark: SparkSession, paths: StreamPaths, zone: str = "UTC", max_files_per_trigger: int = 100) -> None:
    """Keep each distinct (phone, time, cell) sighting once, in checkpointed dedup state.

    Sessions are then cut from these rows with the chunked sequence
    operator, which handles late lines by construction: a late sighting
    simply joins (or bridges) the sessions around it.
    """
    use_rocksdb_state(spark)
    parsed = parsed_stream(spark, paths.landing, zone, max_files_per_trigger)
    rows = kept_records(parsed).select("phone", "lastTime", "cgi").dropDuplicates()
    _run(
        spark,
        rows.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )


def read_sessions(spark: SparkSession, path: str, max_gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    rows = _read_batches(spark, path, "phone string, lastTime bigint, cgi string")
    return sequences.sessions(rows, max_gap_ms).select("phone", "session_start", "session_end", "records", "cells")


def late_drop_counts_stream(spark: SparkSession, paths: StreamPaths, zone: str = "UTC", lateness_ms: int = 2 * HOUR_MS,
                            size_ms: int = TWENTY_MINUTES_MS, max_files_per_trigger: int = 100) -> None:
    """20-minute cell counts, each written once when its window has closed; lines that come too late are dropped.

    A line is late if its time is over ``lateness`` before the delivery time
    in its file's name. Which lines count so depends only on the lines, not on
    how files are grouped into batches. Times after the file's own ten minutes
    are clock errors and aren't counted, so they can't close windows early.
    Files must be read in the order of delivery; the watermark then never
    passes a window that can still get lines. A file whose name has no
    readable time stops the stream with an error.

    Phones are estimated by sketches that grow with what they hold, as most
    cells see few phones in a window and the state has one for each of them.
    """
    use_rocksdb_state(spark)
    parsed = parsed_stream(spark, paths.landing, zone, max_files_per_trigger)
    no_time = F.raise_error(F.concat(F.lit("No delivery time in the file name "), F.coalesce("file_name", F.lit("null"))))
    delivered = F.coalesce(file_window_start(F.col("file_name")), no_time.cast("long"))
    age = delivered - F.col("lastTime")
    rows = (
        kept_rows(parsed, ["file_name", *RECORD_COLUMNS])
        .where((F.col("cgi") != "") & (age <= lateness_ms) & (age > -FILE_WINDOW_MS))
        .withColumn("event_time", F.timestamp_millis("lastTime"))
    )
    counts = (
        rows.withWatermark("event_time", f"{(lateness_ms + FILE_WINDOW_MS) // 1000} seconds")
        .groupBy("cgi", F.window("event_time", f"{size_ms // 1000} seconds"))
        .agg(F.count(F.lit(1)).alias("records"), distinct_estimate("phone").cast("long").alias("phones_estimate"))
        .select("cgi", F.unix_millis(F.col("window.start")).alias("window_start"), "records", "phones_estimate")
    )
    _run(
        spark,
        counts.writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
