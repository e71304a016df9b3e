"""Relational databases over JDBC: parallel range reads and table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _props(user: str | None, password: str | None, driver: str | None) -> dict[str, str]:
    props: dict[str, str] = {}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver is not None:
        props["driver"] = driver
    return props


def column_bounds(spark: SparkSession, url: str, table: str, column: str, user=None, password=None, driver=None):
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=_props(user, password, driver)).first()
    return row["lo"], row["hi"]


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on a numeric column.

    The bounds are taken from the table itself, so the ranges cover every
    row; Spark adds open-ended first and last ranges and a null range.
    """
    props = _props(user, password, driver)
    props["fetchsize"] = str(fetch_size)
    lo, hi = column_bounds(spark, url, table, column, user, password, driver)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions), properties=props,
    )


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    column_types: str | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write ``df`` to ``table`` (``mode`` as in Spark: overwrite, append, ...).

    ``column_types`` declares database types for created tables, e.g.
    ``"cgi VARCHAR(64), origin_name VARCHAR(256)"``; ``overwrite`` with
    ``truncate`` keeps an existing table's definition.
    """
    writer = df.write.mode(mode).option("batchsize", batch_size).option("truncate", "true")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=_props(user, password, driver))


def export_origin_counts(spark: SparkSession, counts: DataFrame, url: str, table: str, mode: str = "overwrite",
                         user: str | None = None, password: str | None = None, driver: str | None = None) -> DataFrame:
    """Write flat origin counts (not nested reports) and read the table back."""
    write_table(counts, url, table, mode, user, password, driver,
                column_types="cgi VARCHAR(64), origin_name VARCHAR(1024)")
    return spark.read.jdbc(url, table, properties=_props(user, password, driver))
