"""Streams over raw files whose lines are made up here."""

import os
import tempfile

from pyspark.sql import functions as F

from cellsight.sources import commits
from cellsight.sources.upserts import read_upserted, upsert_stream_batch
from cellsight.streaming import jobs

PHONES = 30


def test_closed_windows_count_few_phones_exactly(spark):
    """Each of 600 cells sees 30 phones in the first ten minutes; a line four hours later closes their window."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/landing")
    files = {
        "data-gw00a-202403040000.json": [
            f"1,1{i * 7919 % 10**10:010d},1,1,TAU,1,1,4G,1,2024-03-04 00:0{i % 10}:00,{i // PHONES}-1" for i in range(600 * PHONES)
        ],
        "data-gw00a-202403040400.json": ["1,10000000000,1,1,TAU,1,1,4G,1,2024-03-04 04:01:00,1-1"],
    }
    for name, lines in files.items():
        with open(f"{work}/landing/{name}", "w", encoding="utf-8") as file:
            file.writelines(f"{line}\n" for line in lines)
    paths = jobs.StreamPaths(f"{work}/landing", f"{work}/checkpoint", f"{work}/output")
    jobs.late_drop_counts_stream(spark, paths)
    found = jobs.read_window_counts_output(spark, paths.output).collect()
    assert len(found) == 600
    assert {(r.records, r.phones_estimate) for r in found} == {(PHONES, PHONES)}


def test_upserts_write_changes_only_and_keep_few_folders(spark):
    """Each of 12 batches changes one key that all share and adds 500 of its own; the latest batch is then replayed."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"

    def latest():
        return [F.max("n").alias("n")]

    written = 0
    for batch in range(12):
        rows = spark.range(batch * 500, batch * 500 + 500).selectExpr("id AS key", "1L AS n")
        rows = rows.union(spark.sql(f"SELECT -1L, {batch}L")).coalesce(1)
        for _ in range(2 if batch == 11 else 1):
            upsert_stream_batch(spark, root, rows, ["key"], latest, "stream", batch)
        loads = commits.current(spark, root).loads
        assert len(loads) <= 5
        written += spark.read.parquet(f"{root}/{commits.LOADS}/{loads[-1]}").count()
    assert written < 12 * 501 * 3
    found = {r.key: r.n for r in read_upserted(spark, root, rows.schema, ["key"], latest).collect()}
    assert found == {-1: 11} | dict.fromkeys(range(6000), 1)


def _land(folder, files):
    """Raw files with these lines, all made up for the test."""
    os.makedirs(folder)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
            file.writelines(f"{line}\n" for line in lines)


def test_streams_list_files_in_few_tasks(spark):
    """A running stream lists its files in four tasks for each core at most; the session's own setting stays."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(f"{work}/landing", {"data-gw00a-202403040000.json": ["1,2"]})
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, seen = spark.conf.get(key), []
    lines = jobs.raw_line_stream(spark, f"{work}/landing").writeStream.option("checkpointLocation", f"{work}/checkpoint")
    jobs._run(spark, lines.foreachBatch(lambda batch, _: seen.append(int(batch.sparkSession.conf.get(key)))))
    assert seen == [4 * spark.sparkContext.defaultParallelism]
    assert spark.conf.get(key) == before


def test_stream_state_has_few_parts_and_saves_changes(spark):
    """A session with 100 shuffle partitions and few cores gets four parts of state for each core."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    line = "1,10000000000,1,1,TAU,1,1,4G,1,2024-03-04 00:01:00,1-1"
    _land(f"{work}/landing", {"data-gw00a-202403040000.json": [line, line]})
    paths = jobs.StreamPaths(f"{work}/landing", f"{work}/checkpoint", f"{work}/output")
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "100")
    try:
        jobs.dedup_lines_stream(spark, paths)
        assert spark.conf.get(key) == "100"
    finally:
        spark.conf.set(key, before)
    assert jobs.read_flat_output(spark, paths.output).count() == 1
    parts = [name for name in os.listdir(f"{paths.checkpoint}/state/0") if name.isdigit()]
    assert len(parts) == 4 * spark.sparkContext.defaultParallelism
    assert all(os.path.exists(f"{paths.checkpoint}/state/0/{part}/1.changelog") for part in parts)


def test_reject_counts_grow_without_state(spark):
    """Each of three files is a batch of its own; a second run finds one more file."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    kept, bad = "1,10000000000,1,1,TAU,1,1,4G,1,2024-03-04 00:01:00,1-1", "1,10000000000,1,1,TAU,1,1,4G,1,yesterday,1-1"
    _land(f"{work}/landing", {"a.json": [kept, kept, bad], "b.json": [kept], "c.json": [bad]})
    paths = jobs.StreamPaths(f"{work}/landing", f"{work}/checkpoint", f"{work}/output")
    jobs.reject_monitor_stream(spark, paths, max_files_per_trigger=1)
    assert {tuple(r) for r in jobs.read_reject_monitor(spark, paths.output).collect()} == {("kept", 3), ("bad_time", 2), ("too_few_fields", 0)}
    with open(f"{work}/landing/d.json", "w", encoding="utf-8") as file:
        file.write("1,2\n")
    jobs.reject_monitor_stream(spark, paths, max_files_per_trigger=1)
    assert {tuple(r) for r in jobs.read_reject_monitor(spark, paths.output).collect()} == {("kept", 3), ("bad_time", 2), ("too_few_fields", 1)}
    assert not os.path.exists(f"{paths.checkpoint}/state")
