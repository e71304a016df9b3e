"""Intermediate tables of the text operators, on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cellsight.session import fresh_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows below the shared folder and read them from there: later steps don't repeat the work before."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def bucketed(frame: DataFrame, key: str, name: str) -> DataFrame:
    """Write the rows dealt out by `key`, so that later joins on it read them in place instead of shuffling them."""
    spark = frame.sparkSession
    path = fresh_dir(spark, name)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    frame.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    return spark.table(table)


def grouped_for_join(rows: DataFrame, *key: str) -> GroupedData:
    """Group by `key` for a join back on it; the groups have a further column `spread`, a hash of the key.

    Grouped by more columns than the join has, the groups are shuffled once more for it. They are small, and adaptive
    execution splits the rows of a hot key only where a join reads both its sides straight from a shuffle.
    """
    return rows.groupBy(*key, F.hash(*key).alias("spread"))
