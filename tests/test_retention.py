"""Replaced versions, erased phones and writes that died, on small stores of records made up here."""

import tempfile

import pytest

from cellsight.plans import retention
from cellsight.sources import fs
from cellsight.sources.store import read_store, write_store

ROWS = [("7-1", 1, "p"), ("7-1", 1, "p"), ("7-2", 2, " p\t"), ("", 3, "q"), (None, None, None), ("7-2", 4, ""), ("7-3", 5, "q")]


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"


def records(spark, rows=ROWS):
    return spark.createDataFrame(rows, "cgi string, lastTime long, phone string")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def stored_phones(spark, root):
    """Phones in any file below the store, whatever version it belongs to."""
    return {r.phone for r in spark.read.option("recursiveFileLookup", "true").schema("phone string").parquet(f"{root}/_loads").collect()}


def test_folders_of_other_processes_are_reported_and_stay(spark, root):
    write_store(records(spark), root)
    removal = retention.erase_phones(spark, root, ["p"])
    assert removal == retention.Removal([], [root])
    assert "p" not in {r.phone for r in read_store(spark, root).collect()}
    assert fs.has_data_files(spark, f"{root}/cgi=7-1")
    write_store(records(spark), f"{root}/_loads/load=stray")
    assert retention.clean_up(spark, root).left == [f"{root}/_loads/load=stray"]
