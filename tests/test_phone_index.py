"""Looking up a phone in a store that is partitioned by cell."""

import pathlib
import tempfile

from pyspark.sql import functions as F

from cellsight.sources.store import read_store, write_store


def _rows_scanned(df) -> int:
    """Rows that the scan of an executed query passed on."""
    df.collect()

    def scans(plan):
        children = plan.children()
        return [plan] if "Scan" in plan.nodeName() else [s for i in range(children.size()) for s in scans(children.apply(i))]

    return sum(s.metrics().apply("numOutputRows").value() for s in scans(df._jdf.queryExecution().executedPlan()))


def test_files_without_a_phone_are_skipped(spark):
    """Two cells with many made-up phones each, in the same range, so that only an index can tell which has one."""
    ids = spark.range(300_000)
    phone = F.format_string("1%010d", F.col("id") * 7919 % 300_007)
    rows = ids.select(F.when(F.col("id") % 2 == 0, "7-1").otherwise("7-2").alias("cgi"), F.col("id").alias("lastTime"), phone.alias("phone"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    write_store(rows, path)
    store = read_store(spark, path)
    one = rows.where("lastTime = 77").first()
    found = store.where(F.col("phone") == one.phone)
    assert _rows_scanned(found) == 150_000 and found.first().cgi == "7-2"
    assert _rows_scanned(store.where(F.col("phone") == "10000150000x")) == 0


def test_the_index_of_a_small_cell_is_small(spark):
    """50 cells with 40 made-up phones each: a file takes no more than one block of a disk."""
    cell, phone = F.concat(F.col("id") % 50, F.lit("-1")), F.format_string("1%010d", F.col("id") * 7919)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    write_store(spark.range(2_000).select(cell.alias("cgi"), F.col("id").alias("lastTime"), phone.alias("phone")), path)
    sizes = [file.stat().st_size for file in pathlib.Path(path).rglob("*.parquet")]
    assert len(sizes) == 50 and max(sizes) <= 4096
