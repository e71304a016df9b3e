"""Named Parquet tables in a folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cellsight.session import fresh_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a session-scoped view under its name, for SQL queries."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows below the shared folder and read them from there, so that later steps don't compute them again."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
