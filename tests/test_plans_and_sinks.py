"""Physical plans prune and push down as intended; every sink round-trips."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cellsight.operators.records import phone_filter, time_range_filter, watchlist_cells, watchlist_join
from cellsight.plans import extract_jobs, signal_jobs
from cellsight.sources import fs
from cellsight.sources.store import  read_store, write_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Made-up probe lines: cells that look like numbers or dates, an empty cell, a bad line.
LINES = [
    "x,p1,x,x,x,x,x,x,x,2024-03-05 10:00:00,518207-2",
    "x,p2,x,x,x,x,x,x,x,2024-03-05 10:00:05,518207-2",
    "x,p1,x,x,x,x,x,x,x,2024-03-05 11:00:00,007",
    "x,p3,x,x,x,x,x,x,x,2024-03-05 12:00:00,2024-01-01",
    "x,p4,x,x,x,x,x,x,x,2024-03-05 12:00:00,,y",
    "x,p5,x,x,x,x,x,x,x,n/a,518207-2",
]


def _line_df(spark, lines, file_name="data-a.json"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(lines)], "file_name string, line_no bigint, value string")


def test_filters_reach_the_parquet_scan(spark, tables):
    s = read_store(spark, f"{tables}/sightings.parquet")
    plan = _plan(time_range_filter(phone_filter(s, "10900000001"), 1, 2))
    assert "PushedFilters: [IsNotNull(phone), IsNotNull(lastTime), EqualTo(phone,10900000001)" in plan
    assert "GreaterThanOrEqual(lastTime,1)" in plan and "LessThan(lastTime,2)" in plan


def test_parsing_has_no_python_in_the_plan(spark, tables):
    plan = _plan(signal_jobs.parse_signal_lines(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert node not in plan
    assert "ReadSchema: struct<file_name:string,line_no:bigint,value:string>" in plan


def test_count_reads_only_the_value_column(spark, tables):
    plan = _plan(signal_jobs.raw_phone_counts(spark, tables))
    assert "ReadSchema: struct<file_name:string,value:string>" in plan


def test_text_export_and_client_fetch(spark, tables):
    s = spark.read.parquet(f"{tables}/sightings.parquet").where("lastTime > 1709856000000")
    out = _tmp() + "/export"
    extract_jobs.export_text(s, out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    fetched = sorted(extract_jobs.fetch_lines(s))
    assert lines == fetched and len(lines) == s.count()
    assert all(", " in v for v in lines)


def test_store_write_is_one_file_per_small_cell(spark, tables):
    s = read_store(spark, f"{tables}/sightings.parquet")
    path = _tmp() + "/store"
    write_store(s, path)
    counts = [len([f for f in fs.list_files(spark, f"{path}/{d}") if f.endswith(".parquet")]) for d in fs.list_dirs(spark, path)]
    assert sum(1 for n in counts if n == 1) >= len(counts) - 3


def test_sql_forms_equal_dataframe_forms(spark, tables):
    from cellsight.operators import records as rec

    s = spark.read.parquet(f"{tables}/sightings.parquet")
    lists = spark.read.parquet(f"{tables}/cell_watchlist.parquet")
    cells = rec.watchlist_cells(lists, "g4-corridor")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(rec.sql_watchlist_join(s, cells)) == rows(rec.watchlist_join(s, cells))
    assert rows(rec.sql_after_threshold(s, 1709856000000)) == rows(rec.after_threshold(s, 1709856000000))
    plan = _plan(rec.sql_after_threshold(s, 1709856000000))
    assert "GreaterThan(lastTime,1709856000000)" in plan


def test_many_small_cells_are_written_by_several_tasks(spark):
    """Each file takes time of its own, however few bytes a store has."""
    path = _tmp() + "/store"
    write_store(spark.range(200).select(F.concat("id", F.lit("-1")).alias("cgi"), F.col("id").alias("lastTime"), F.lit("p").alias("phone")), path)
    files = [f for d in fs.list_dirs(spark, path) for f in fs.list_files(spark, f"{path}/{d}") if f.endswith(".parquet")]
    assert len(files) == 200
    assert len({f.split("-")[1] for f in files}) == 8


def _many_cells(spark):
    """5,000 made-up records of 500 cells and of none."""
    cell = F.when(F.col("id") % 501 > 0, F.concat(F.col("id") % 501, F.lit("-1"))).otherwise("")
    return spark.range(5_000).select(cell.alias("cgi"), F.col("id").alias("lastTime"), F.lit("p").alias("phone"))


def _files(spark, root, version=None):
    return {r.file for r in read_store(spark, root, version).select(F.input_file_name().alias("file")).collect()}
